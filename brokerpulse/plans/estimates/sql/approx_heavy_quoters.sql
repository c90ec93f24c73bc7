SELECT
    ref_month,
    broker_id,
    sum(count(*)) OVER (PARTITION BY ref_month)::BIGINT AS month_rows,
    count(*) AS rows_estimate
FROM quote_daily
WHERE broker_id IS NOT NULL
GROUP BY ref_month, broker_id
QUALIFY rows_estimate >= 0.002 * month_rows
