-- uses: monthly_budget_periods
SELECT * EXCLUDE (ref_month) FROM monthly_budget_periods WHERE ref_month = DATE '2025-06-01'
