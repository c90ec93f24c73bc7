-- uses: folded_premium, folded_quotes, folded_renewals, motor_budget
SELECT broker_id, line, sector FROM folded_premium
UNION SELECT broker_id, line, sector FROM folded_quotes
UNION SELECT broker_id, line, sector FROM folded_renewals
UNION SELECT broker_id, line, sector FROM motor_budget
