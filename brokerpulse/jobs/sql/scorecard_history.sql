-- uses: monthly_scorecards
FROM monthly_scorecards
