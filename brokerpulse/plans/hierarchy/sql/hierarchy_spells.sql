-- uses: monthly_positions
SELECT
    broker_id,
    min(ref_month) AS valid_from,
    lead(min(ref_month)) OVER (PARTITION BY broker_id ORDER BY min(ref_month)) AS valid_to,
    root_id, advisor_id, branch_id, territory_id,
    count(*)::INTEGER AS snapshot_count
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY broker_id ORDER BY ref_month) - row_number() OVER (
            PARTITION BY broker_id, root_id, advisor_id, branch_id, territory_id ORDER BY ref_month
        ) AS spell
    FROM monthly_positions
)
GROUP BY broker_id, root_id, advisor_id, branch_id, territory_id, spell
