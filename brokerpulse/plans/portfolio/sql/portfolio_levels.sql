WITH cents AS (
    SELECT
        ref_month, org_level, unit_id,
        (100 * sum(COLUMNS(['premium', 'cancelled', 'last_year', 'budget'])))::HUGEINT
    FROM (
        SELECT
            *,
            unnest(['root', 'advisor', 'branch', 'territory', 'company']) AS org_level,
            unnest([root_id, advisor_id, branch_id::VARCHAR, territory_id::VARCHAR, NULL]) AS unit_id
        FROM portfolio_broker
    )
    GROUP BY ALL
)
SELECT
    ref_month, org_level, unit_id,
    coalesce(COLUMNS(['premium', 'budget']) / 100, 0)::DECIMAL(18, 2),
    coalesce(round(1000 * premium / nullif(budget, 0)) / 10, 0)::DECIMAL(18, 1) AS attainment_pct,
    coalesce(round(1000 * (premium - last_year) / nullif(last_year, 0)) / 10, 0)::DECIMAL(18, 1)
        AS growth_pct,
    coalesce(abs(round(1000 * cancelled / nullif(premium, 0))) / 10, 0)::DECIMAL(18, 1)
        AS cancellation_pct
FROM cents
