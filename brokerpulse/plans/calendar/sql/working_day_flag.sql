-- uses: business_calendar
SELECT DISTINCT issue_date AS as_of, issue_date IN (FROM business_calendar) AS is_working_day
FROM quote_daily
WHERE issue_date IS NOT NULL
