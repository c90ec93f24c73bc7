-- uses: current_brokers
SELECT ref_month, broker_id, advisor_id, certain
FROM (
    SELECT ref_month, list(broker_id) AS sellers, count(*) = count(broker_id) AS certain
    FROM premium_monthly
    GROUP BY ALL
)
JOIN current_brokers ON NOT list_contains(sellers, broker_id)
