-- uses: monthly_premium_periods
SELECT * EXCLUDE (ref_month) FROM monthly_premium_periods WHERE ref_month = DATE '2025-06-01'
