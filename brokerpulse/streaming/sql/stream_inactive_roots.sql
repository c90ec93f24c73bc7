-- uses: eligible_brokers
SELECT
    date_trunc('month', issue_date)::DATE AS issue_month,
    root_id,
    advisor_id,
    count(*) AS row_count,
    max(issue_date) AS last_issue_date
FROM quote_daily
WHERE issue_date IS NOT NULL AND broker_id IN (SELECT broker_id FROM eligible_brokers)
GROUP BY ALL
HAVING sum(effort_total) = 0
