-- uses: monthly_scorecards
SELECT * REPLACE (DATE '2025-06-17' AS as_of)
FROM monthly_scorecards
WHERE ref_month = DATE '2025-06-01'
