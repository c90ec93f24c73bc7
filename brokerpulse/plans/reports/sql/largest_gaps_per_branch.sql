-- uses: motor_budget, folded_premium, current_brokers
WITH gaps AS (
    SELECT
        ref_month, broker_id,
        planned::DECIMAL(18, 2) AS budget,
        coalesce(sold, 0)::DECIMAL(18, 2) AS premium_total,
        (budget - premium_total)::DECIMAL(18, 2) AS gap
    FROM (SELECT ref_month, broker_id, sum(budget) AS planned FROM motor_budget GROUP BY ALL)
    LEFT JOIN (
        SELECT ref_month, broker_id, sum(premium_total) AS sold
        FROM folded_premium
        WHERE line = 'AUTOMOVEL'
        GROUP BY ALL
    ) USING (ref_month, broker_id)
)
SELECT
    ref_month,
    branch_id,
    row_number() OVER (PARTITION BY ref_month, branch_id ORDER BY gap DESC, broker_id)::INTEGER AS gap_rank,
    broker_id, budget, premium_total, gap
FROM gaps JOIN current_brokers USING (broker_id)
WHERE branch_id IS NOT NULL AND ref_month <= DATE '2025-06-01' AND budget > 0 AND gap > 0
QUALIFY gap_rank <= 5
