-- uses: current_brokers, renewal_target_list
SELECT
    ref_month, territory_id, branch_id, expected, renewed,
    if(expected > 0, round(10000 * renewed / expected) / 100, NULL)::DECIMAL(18, 2) AS renewed_pct,
    renewal_pct AS target_pct,
    CASE WHEN renewal_pct IS NOT NULL
        THEN greatest(ceil((100 * renewal_pct)::HUGEINT * expected / 10000) - renewed, 0)
    END::BIGINT AS policies_short
FROM (
    SELECT ref_month, territory_id, branch_id, coalesce(sum(COLUMNS(['expected', 'renewed'])), 0)::BIGINT
    FROM renewal_monthly LEFT JOIN current_brokers USING (broker_id)
    GROUP BY ALL
)
LEFT JOIN renewal_target_list USING (ref_month, territory_id)
