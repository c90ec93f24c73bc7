-- uses: watched_quotes
SELECT count(DISTINCT issue_date) AS day_count
FROM watched_quotes
WHERE issue_month = DATE '2025-06-01' AND isodow(issue_date) <= 5
