-- uses: monthly_targets
SELECT
    broker_id, advisor_id, branch_id, territory_id, sector,
    proposals_needed, quotes_needed, days_elapsed, days_total, quotes_pace, proposals_pace
FROM monthly_targets
WHERE ref_month = DATE '2025-06-01'
