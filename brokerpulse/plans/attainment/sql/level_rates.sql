-- uses: monthly_levels
SELECT
    org_level, broker_id, advisor_id, branch_id, territory_id, sector,
    avg_ticket, conversion_pct, refusal_pct
FROM monthly_levels
WHERE ref_month = DATE '2025-06-01'
