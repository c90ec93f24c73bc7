SELECT
    root_id,
    coalesce(sum(motor), 0)::DECIMAL(18, 2) AS motor_premium,
    coalesce(sum(life), 0)::DECIMAL(18, 2) AS life_premium,
    CASE
        WHEN motor_premium > 0 THEN if(life_premium > 0, 'both', 'motor_only')
        ELSE if(life_premium > 0, 'life_only', 'neither')
    END AS sells,
    rank() OVER (ORDER BY motor_premium DESC) AS motor_rank
FROM (
    SELECT root_id, ref_month, premium_total AS motor FROM premium_monthly
    UNION ALL BY NAME
    SELECT root_id, ref_month, premium AS life FROM portfolio_broker
)
WHERE root_id IS NOT NULL AND ref_month BETWEEN DATE '2025-01-01' AND DATE '2025-06-01'
GROUP BY root_id
