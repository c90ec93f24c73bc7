WITH weak AS (
    SELECT
        *,
        year(ref_month) * 12 + month(ref_month)
            - row_number() OVER (PARTITION BY root_id ORDER BY ref_month) AS streak
    FROM (
        SELECT root_id, ref_month, coalesce(sum(COLUMNS(['premium', 'budget'])), 0)
        FROM portfolio_broker
        WHERE root_id IS NOT NULL
        GROUP BY ALL
    )
    WHERE budget = 0 OR round((100000 * premium)::HUGEINT / nullif(100 * budget, 0)::HUGEINT) < 1000
)
SELECT
    root_id,
    min(ref_month) AS first_month,
    max(ref_month) AS last_month,
    count(*)::INTEGER AS month_count,
    sum(budget - premium)::DECIMAL(18, 2) AS shortfall,
    max(ref_month) = (SELECT max(ref_month) FROM portfolio_broker) AS ongoing
FROM weak
GROUP BY root_id, streak
HAVING count(*) >= 3
