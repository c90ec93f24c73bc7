-- uses: folded_premium, motor_budget
SELECT
    ref_month,
    broker_id,
    coalesce(sold, 0)::DECIMAL(18, 2) AS premium_total,
    coalesce(planned, 0)::DECIMAL(18, 2) AS budget,
    coalesce(round((100000 * sold)::HUGEINT / nullif(100 * planned, 0)::HUGEINT) / 10, 0)
        ::DECIMAL(18, 1) AS attainment_pct,
    (attainment_pct < 100)::INTEGER AS below_target
FROM (
    SELECT ref_month, broker_id, sum(premium_total) AS sold
    FROM folded_premium
    WHERE line = 'AUTOMOVEL' AND broker_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (SELECT ref_month, broker_id, sum(budget) AS planned FROM motor_budget GROUP BY ALL)
    USING (ref_month, broker_id)
