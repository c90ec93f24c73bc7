-- uses: monthly_placed_rows
SELECT * EXCLUDE (ref_month) FROM monthly_placed_rows WHERE ref_month = DATE '2025-06-01'
