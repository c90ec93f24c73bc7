-- uses: folded_quotes, folded_premium
SELECT broker_id, line, sector FROM folded_quotes
EXCEPT
SELECT broker_id, line, sector FROM folded_premium
