-- uses: monthly_levels
SELECT
    org_level, broker_id, advisor_id, branch_id, territory_id, sector, budget, premium_total,
    if(org_level = 'broker', budget - premium_total, greatest(budget - premium_total, 0))
        ::DECIMAL(18, 2) AS gap,
    renewal_pct,
    if(renewed = 0, 0, due_cents / 10000 / (100 * renewed)) AS renewals_due,
    if(renewed = 0, gap_cents / 100, gap_cents / 10000 / (100 * renewed)) AS adjusted_gap
FROM monthly_levels
WHERE ref_month = DATE '2025-06-01'
