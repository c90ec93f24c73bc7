-- uses: monthly_mart
-- swaps: report_months for first_night_month
-- swaps: folded_quotes for first_night_quotes
SELECT * FROM monthly_mart
