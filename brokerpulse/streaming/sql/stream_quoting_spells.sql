WITH days AS (
    SELECT
        broker_id,
        issue_date,
        sum(effort_total) AS effort,
        issue_date - lag(issue_date) OVER (PARTITION BY broker_id ORDER BY issue_date) AS silence
    FROM quote_daily
    WHERE broker_id IS NOT NULL AND issue_date IS NOT NULL AND effort_total > 0
    GROUP BY broker_id, issue_date
)
SELECT
    broker_id,
    min(issue_date) AS first_date,
    max(issue_date) AS last_date,
    count(*) AS quote_days,
    sum(effort)::BIGINT AS effort_total
FROM (
    SELECT *, count(*) FILTER (silence > 14) OVER (PARTITION BY broker_id ORDER BY issue_date) AS spell
    FROM days
)
GROUP BY broker_id, spell
