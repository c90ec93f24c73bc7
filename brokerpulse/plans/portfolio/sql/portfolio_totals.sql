-- uses: monthly_scorecards
SELECT COLUMNS('_(id|name)$|^(policies|premium|cancelled|last_year|budget|forecast)(_ytd)?$')
FROM monthly_scorecards
WHERE ref_month = DATE '2025-06-01'
