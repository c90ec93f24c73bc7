SELECT DISTINCT broker_id, advisor_id
FROM broker_hierarchy
WHERE broker_id NOT IN (SELECT broker_id FROM portfolio_broker WHERE ref_month = DATE '2025-06-01')
