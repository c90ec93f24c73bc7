-- uses: monthly_scorecards
SELECT COLUMNS('_(id|name)$|^below_target|^declining')
FROM monthly_scorecards
WHERE ref_month = DATE '2025-06-01'
