WITH quotes AS (SELECT *, date_trunc('month', issue_date)::DATE AS issue_month FROM quote_daily),
idle AS (
    SELECT issue_month AS idle_month, advisor_id, root_id
    FROM quotes
    WHERE root_id IS NOT NULL AND advisor_id IS NOT NULL AND issue_month <= DATE '2025-05-01'
    GROUP BY ALL
    HAVING sum(effort_total) = 0
)
SELECT
    idle_month,
    advisor_id,
    count(*) AS idle_roots,
    count(*) FILTER (0 < (
        SELECT sum(effort_total) FROM quotes
        WHERE quotes.root_id = idle.root_id AND issue_month = idle_month + INTERVAL 1 MONTH
    )) AS reactivated,
    (
        SELECT count(DISTINCT created_at::DATE)
        FROM alert_publications JOIN staff_users USING (user_id)
        WHERE alert_id = 19 AND tax_id = advisor_id AND date_trunc('month', created_at) = idle_month
    ) AS alert_days
FROM idle
GROUP BY idle_month, advisor_id
