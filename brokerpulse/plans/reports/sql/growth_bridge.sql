-- uses: current_brokers
WITH old AS (
    SELECT broker_id, coalesce(sum(premium_total), 0) AS was FROM premium_monthly
    WHERE ref_month BETWEEN DATE '2024-01-01' AND DATE '2024-05-01'
    GROUP BY ALL
),
new AS (
    SELECT broker_id, coalesce(sum(premium_total), 0) AS now FROM premium_monthly
    WHERE ref_month BETWEEN DATE '2025-01-01' AND DATE '2025-05-01'
    GROUP BY ALL
)
SELECT branch_id, coalesce(COLUMNS(* EXCLUDE (branch_id)), 0)::DECIMAL(18, 2)
FROM (
    SELECT
        branch_id,
        sum(was) AS premium_ytd_ly,
        sum(now) FILTER (was IS NULL) AS gained,
        sum(-was) FILTER (now IS NULL) AS lost,
        sum(now - was) FILTER (now > was) AS growing,
        sum(now - was) FILTER (now <= was) AS shrinking,
        sum(now) AS premium_ytd
    FROM old FULL JOIN new USING (broker_id) LEFT JOIN current_brokers USING (broker_id)
    WHERE broker_id IS NOT NULL
    GROUP BY ALL
)
