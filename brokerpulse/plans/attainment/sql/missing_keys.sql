-- uses: monthly_missing_keys
SELECT * EXCLUDE (ref_month) FROM monthly_missing_keys WHERE ref_month = DATE '2025-06-01'
