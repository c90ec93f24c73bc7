SELECT
    date_trunc('week', issue_date)::DATE AS week_start,
    advisor_id,
    count(*) FILTER (NOT late) AS on_time_rows,
    coalesce(sum(effort_total) FILTER (NOT late), 0)::BIGINT AS on_time_effort,
    count(*) FILTER (late) AS late_rows,
    coalesce(sum(effort_total) FILTER (late), 0)::BIGINT AS late_effort
FROM (SELECT *, loaded_at::DATE > issue_date + 7 AS late FROM quote_daily)
WHERE issue_date IS NOT NULL
GROUP BY ALL
