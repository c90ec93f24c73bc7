-- uses: motor_budget, current_brokers
WITH brokers AS (
    SELECT broker_id, branch_id, budget, premium_ytd, 1.5 * budget::DOUBLE / premium_ytd AS capped_at
    FROM current_brokers
    JOIN (
        SELECT broker_id, sum(budget)::DECIMAL(18, 2) AS budget FROM motor_budget
        WHERE ref_month = DATE '2025-06-01'
        GROUP BY ALL
    ) USING (broker_id)
    JOIN (
        SELECT broker_id, sum(premium_total)::DECIMAL(18, 2) AS premium_ytd FROM premium_monthly
        WHERE ref_month BETWEEN DATE '2025-01-01' AND DATE '2025-05-01'
        GROUP BY ALL
    ) USING (broker_id)
    WHERE branch_id IS NOT NULL AND budget > 0 AND premium_ytd > 0
),
-- A broker is capped if the branch's budget is not yet used up at the factor that caps it.
judged AS (
    SELECT own.*, (
        SELECT sum(least(1.5 * budget, own.capped_at * premium_ytd)) < sum(budget)
        FROM brokers WHERE branch_id = own.branch_id
    ) AS capped
    FROM brokers AS own
)
SELECT
    broker_id, branch_id, budget, premium_ytd,
    if(capped, 1.5 * budget, premium_ytd::DOUBLE
        * sum(budget - if(capped, 1.5 * budget, 0)) OVER branch
        / sum(if(capped, 0, premium_ytd)) OVER branch) AS new_budget
FROM judged
WINDOW branch AS (PARTITION BY branch_id)
