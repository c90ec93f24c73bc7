-- uses: monthly_quote_periods
SELECT * EXCLUDE (ref_month) FROM monthly_quote_periods WHERE ref_month = DATE '2025-06-01'
