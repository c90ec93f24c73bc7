-- uses: monthly_scorecards
SELECT COLUMNS('_(id|name)$|^avg_ticket|^(growth|cancellation)_pct')
FROM monthly_scorecards
WHERE ref_month = DATE '2025-06-01'
