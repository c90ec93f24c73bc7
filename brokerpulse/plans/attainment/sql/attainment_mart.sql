-- uses: monthly_mart
SELECT * FROM monthly_mart WHERE ref_month = DATE '2025-06-01'
