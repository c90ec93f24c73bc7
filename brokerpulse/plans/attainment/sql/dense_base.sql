-- uses: monthly_dense_rows
SELECT * EXCLUDE (ref_month) FROM monthly_dense_rows WHERE ref_month = DATE '2025-06-01'
