-- uses: monthly_base
SELECT * EXCLUDE (ref_month) FROM monthly_base WHERE ref_month = DATE '2025-06-01'
