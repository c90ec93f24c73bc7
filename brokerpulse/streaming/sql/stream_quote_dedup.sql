SELECT
    loaded_at::DATE AS load_date,
    count(*) AS rows_kept,
    coalesce(sum(effort_total), 0)::BIGINT AS effort_total,
    coalesce(sum(quote_premium_total), 0)::DECIMAL(18, 2) AS quote_premium_total
FROM (SELECT DISTINCT * FROM quote_daily)
GROUP BY ALL
