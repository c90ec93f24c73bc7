SELECT
    date_trunc('month', issue_date)::DATE AS issue_month,
    broker_id,
    count(*) FILTER (loaded_at < DATE '2025-06-01') AS rows_before,
    coalesce(sum(effort_total) FILTER (loaded_at < DATE '2025-06-01'), 0)::BIGINT AS effort_before,
    count(*) AS rows_after,
    coalesce(sum(effort_total), 0)::BIGINT AS effort_after
FROM quote_daily
WHERE issue_date IS NOT NULL
GROUP BY ALL
HAVING max(loaded_at) >= DATE '2025-06-01'
