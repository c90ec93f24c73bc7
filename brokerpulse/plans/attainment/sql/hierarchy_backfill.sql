-- uses: monthly_replacements
SELECT * EXCLUDE (ref_month) FROM monthly_replacements WHERE ref_month = DATE '2025-06-01'
