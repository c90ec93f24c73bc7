-- uses: current_brokers
SELECT
    broker_id,
    ref_month,
    if(p.territory_id IS NULL, h.branch_id, p.branch_id) AS branch_id,
    coalesce(p.territory_id, h.territory_id) AS territory_id,
    coalesce(sum(premium), 0)::DECIMAL(18, 2) AS premium
FROM portfolio_broker AS p LEFT JOIN current_brokers AS h USING (broker_id)
GROUP BY broker_id, ref_month, p.branch_id, p.territory_id, h.branch_id, h.territory_id
