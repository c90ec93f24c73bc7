-- uses: current_brokers
SELECT
    ref_month,
    p.branch_id AS old_branch_id,
    if(h.broker_id IS NULL, p.branch_id, h.branch_id) AS new_branch_id,
    h.broker_id IS NOT NULL AS broker_known,
    count(*) AS row_count,
    coalesce(sum(premium_total), 0)::DECIMAL(18, 2) AS premium_total
FROM premium_monthly AS p LEFT JOIN current_brokers AS h ON h.broker_id = p.broker_id
GROUP BY ALL
