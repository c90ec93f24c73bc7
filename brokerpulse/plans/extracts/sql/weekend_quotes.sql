-- uses: folded_quotes
SELECT broker_id, line, sector, issue_date, effort_total
FROM folded_quotes
WHERE sector IN ('CAMINHAO', 'INDIVIDUAIS') AND isodow(issue_date) > 5
