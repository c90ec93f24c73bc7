-- uses: monthly_measures, renewal_target_list
WITH targeted AS (
    SELECT * FROM monthly_measures
    LEFT JOIN renewal_target_list USING (ref_month, territory_id)
    WHERE sector IN ('CAMINHAO', 'INDIVIDUAIS')
),
summed AS (
    SELECT
        ref_month, org_level, broker_id, advisor_id, branch_id, territory_id, sector,
        coalesce(sum(COLUMNS(['budget', 'premium_total', 'new_policy_premium'])), 0)::DECIMAL(18, 2),
        coalesce(sum(COLUMNS(['new_policies', 'expected'])), 0),
        sum(COLUMNS('^quotes_[a-z]+$|^proposals_[a-z]+$|^renewed$|^renewed_premium$')),
        coalesce(max(renewal_pct), 0) AS renewal_pct
    FROM (
        SELECT 'broker' AS org_level, * FROM targeted
        UNION ALL BY NAME
        SELECT 'advisor' AS org_level, * EXCLUDE (broker_id, branch_id, territory_id) FROM targeted
        UNION ALL BY NAME
        SELECT 'branch' AS org_level, * EXCLUDE (broker_id, advisor_id, territory_id) FROM targeted
        UNION ALL BY NAME
        SELECT 'territory' AS org_level, * EXCLUDE (broker_id, advisor_id, branch_id) FROM targeted
    )
    GROUP BY ALL
)
SELECT
    *,
    if(org_level = 'broker', NULL, 0) AS unknown_count,
    if(new_policies > 0, round((100 * new_policy_premium)::HUGEINT / new_policies) / 100, 0)
        ::DECIMAL(18, 2) AS avg_ticket,
    if(quotes_net > 0, round(10000 * coalesce(proposals_total, unknown_count) / quotes_net) / 100, 0)
        ::DECIMAL(18, 2) AS conversion_pct,
    if(quotes_refused > 0, round(10000 * coalesce(proposals_issued, unknown_count) / quotes_refused) / 100, 0)
        ::DECIMAL(18, 2) AS refusal_pct,
    -- Renewals due and the adjusted gap, in cents, as whole numbers over one divisor.
    if(renewed = 0, 1, 10000 * renewed) AS divisor,
    (100 * renewal_pct)::HUGEINT * expected - 10000 * renewed AS renewals_short,
    if(renewed = 0, 0, (100 * renewed_premium)::HUGEINT * renewals_short) AS due_cents,
    (100 * (budget - premium_total))::HUGEINT * divisor - due_cents AS gap_cents
FROM summed
