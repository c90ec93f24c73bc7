-- uses: watched_quotes
SELECT root_id, advisor_id, sum(effort_total)::BIGINT AS prev_quotes, 'mai' AS prev_month_name
FROM watched_quotes
WHERE issue_month = DATE '2025-05-01'
GROUP BY ALL
