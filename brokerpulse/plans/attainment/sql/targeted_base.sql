-- uses: attainment_base, funnel_targets
SELECT
    base.*,
    if(t.sector IS NULL, 0, COLUMNS(t.* EXCLUDE (broker_id, advisor_id, branch_id, territory_id, sector)))
FROM attainment_base AS base
LEFT JOIN funnel_targets AS t
    ON t.sector = base.sector
    AND t.broker_id IS NOT DISTINCT FROM base.broker_id
    AND t.advisor_id IS NOT DISTINCT FROM base.advisor_id
    AND t.branch_id IS NOT DISTINCT FROM base.branch_id
    AND t.territory_id IS NOT DISTINCT FROM base.territory_id
