-- uses: watched_quotes
SELECT root_id, advisor_id, max(broker_id) AS broker_id, max(broker_name) AS broker_name
FROM watched_quotes
WHERE issue_month = DATE '2025-06-01'
GROUP BY ALL
HAVING sum(effort_total) = 0
