-- uses: eligible_brokers
SELECT
    e.root_id,
    if(bool_or(in_june), 'only_nulls', 'no_rows') AS reason,
    max(e.advisor_id) AS advisor_id,
    count(DISTINCT broker_id) AS broker_count,
    max(issue_date) FILTER (issue_date < DATE '2025-06-01' AND effort_total > 0) AS last_quote_date
FROM eligible_brokers AS e
LEFT JOIN (SELECT *, last_day(issue_date) = DATE '2025-06-30' AS in_june FROM quote_daily)
    USING (broker_id)
WHERE e.root_id IS NOT NULL
GROUP BY e.root_id
HAVING count(effort_total) FILTER (in_june) = 0
