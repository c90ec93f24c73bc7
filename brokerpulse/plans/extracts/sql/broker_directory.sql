-- uses: current_brokers, latest_positions
SELECT
    broker_id, today.root_id, coalesce(today.advisor_id, latest.advisor_id) AS advisor_id,
    today.branch_id, today.territory_id,
    CASE
        WHEN latest.ref_month IS NULL THEN 'untouched'
        WHEN today.advisor_id IS NULL THEN 'updated'
        ELSE 'protected'
    END AS action
FROM current_brokers AS today LEFT JOIN latest_positions AS latest USING (broker_id)
UNION ALL
SELECT * EXCLUDE (ref_month), 'inserted'
FROM latest_positions ANTI JOIN current_brokers USING (broker_id)
