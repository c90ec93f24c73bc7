-- uses: monthly_measures
SELECT * EXCLUDE (ref_month) FROM monthly_measures WHERE ref_month = DATE '2025-06-01'
