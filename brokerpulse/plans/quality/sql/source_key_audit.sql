WITH keys AS (
    SELECT
        source_table, ref_month, broker_id,
        [broker_id::VARCHAR, upper(rtrim(line, ' ')), upper(rtrim(sector, ' ')), day::VARCHAR] AS key
    FROM (
        SELECT 'quote_daily' AS source_table, ref_month, broker_id, line, sector, issue_date AS day
        FROM quote_daily
        UNION ALL
        SELECT 'premium_monthly', ref_month, broker_id, line, sector, ref_month FROM premium_monthly
        UNION ALL
        SELECT 'renewal_monthly', ref_month, broker_id, line, sector, ref_month FROM renewal_monthly
        UNION ALL
        SELECT 'broker_budget', ref_month, broker_id, unit, sector, ref_month FROM broker_budget
    )
)
SELECT
    source_table,
    ref_month,
    count(*) AS row_count,
    count(*) FILTER (list_count(key) < 4) AS null_key_rows,
    count(*) FILTER (list_count(key) = 4 AND copy_no = 2) AS repeated_keys,
    count(broker_id) FILTER (broker_id NOT IN (SELECT broker_id FROM broker_hierarchy))
        AS unknown_broker_rows
FROM (SELECT *, row_number() OVER (PARTITION BY source_table, ref_month, key) AS copy_no FROM keys)
GROUP BY ALL
