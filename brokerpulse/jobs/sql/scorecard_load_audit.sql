-- uses: monthly_scorecards, portfolio_scorecard
SELECT 1 AS load_no, ref_month, 0 AS rows_deleted, count(*) AS rows_inserted
FROM monthly_scorecards
GROUP BY ref_month
UNION ALL
SELECT 2, DATE '2025-06-01', count(*), count(*) FROM portfolio_scorecard
