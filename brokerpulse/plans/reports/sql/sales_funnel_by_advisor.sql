-- uses: folded_quotes, folded_premium
WITH summed AS (
    SELECT
        ref_month, advisor_id, sector,
        coalesce(sum(quotes_total), 0)::BIGINT AS quotes_total,
        coalesce(sum(quotes_net), 0)::BIGINT AS quotes_net,
        coalesce(sum(proposals_total), 0)::BIGINT AS proposals_total,
        coalesce(sum(proposals_issued), 0)::BIGINT AS proposals_issued,
        coalesce(sum(new_policies), 0)::BIGINT AS new_policies,
        coalesce(sum(new_policy_premium), 0)::DECIMAL(18, 2) AS new_policy_premium
    FROM (FROM folded_quotes UNION ALL BY NAME FROM folded_premium)
    GROUP BY ALL
),
funnel AS (
    SELECT
        *,
        if(quotes_net > 0, round(10000 * proposals_total / quotes_net) / 100, 0)::DECIMAL(18, 2)
            AS conversion_pct,
        if(new_policies > 0, round((100 * new_policy_premium)::HUGEINT / new_policies) / 100, 0)
            ::DECIMAL(18, 2) AS avg_ticket
    FROM summed
)
SELECT now.*, earlier.conversion_pct AS conversion_pct_ly
FROM funnel AS now
LEFT JOIN funnel AS earlier
    ON earlier.ref_month = now.ref_month - INTERVAL 1 YEAR
    AND earlier.advisor_id IS NOT DISTINCT FROM now.advisor_id
    AND earlier.sector IS NOT DISTINCT FROM now.sector
