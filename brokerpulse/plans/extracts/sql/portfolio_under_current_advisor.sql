-- uses: current_brokers
SELECT
    p.broker_id,
    ref_month,
    if(h.broker_id IS NULL, p.advisor_id, h.advisor_id) AS advisor_id,
    coalesce(sum(premium), 0)::DECIMAL(18, 2) AS premium
FROM portfolio_broker AS p LEFT JOIN current_brokers AS h ON h.broker_id = p.broker_id
GROUP BY p.broker_id, ref_month, p.advisor_id, h.broker_id, h.advisor_id
