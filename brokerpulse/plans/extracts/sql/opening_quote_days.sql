SELECT
    advisor_id,
    issue_date,
    coalesce(sum(effort_total), 0)::BIGINT AS effort_total,
    row_number() OVER (PARTITION BY advisor_id, last_day(issue_date) ORDER BY issue_date)::INTEGER AS place
FROM quote_daily
WHERE issue_date IS NOT NULL
GROUP BY advisor_id, issue_date
QUALIFY place <= (
    SELECT count(DISTINCT issue_date) FROM quote_daily
    WHERE issue_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-17'
)
