SELECT
    date_trunc('month', issue_date)::DATE AS issue_month,
    territory_id,
    branch_id,
    count(*) AS row_count,
    coalesce(sum(quotes_total), 0)::BIGINT AS quotes_total,
    coalesce(sum(quote_premium_total), 0)::DECIMAL(18, 2) AS quote_premium_total
FROM quote_daily AS q
ASOF LEFT JOIN (
    SELECT * FROM hierarchy_history
    QUALIFY row_number() OVER (
        PARTITION BY broker_id, ref_month
        ORDER BY branch_id DESC NULLS LAST, territory_id DESC NULLS LAST
    ) = 1
) AS h ON q.broker_id = h.broker_id AND q.issue_date >= h.ref_month
GROUP BY ALL
