-- uses: monthly_scorecards, portfolio_scorecard
FROM monthly_scorecards WHERE ref_month <> DATE '2025-06-01'
UNION ALL
FROM portfolio_scorecard
