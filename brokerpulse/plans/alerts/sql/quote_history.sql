-- uses: watched_quotes
SELECT broker_id, broker_name, root_id, advisor_id, issue_date, sum(effort_total)::BIGINT AS effort_total
FROM watched_quotes
GROUP BY ALL
