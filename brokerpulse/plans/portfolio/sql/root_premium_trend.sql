SELECT
    root_id,
    count(*)::INTEGER AS month_count,
    regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept,
    intercept + 12 * slope AS next_month
FROM (
    SELECT root_id, datediff('month', DATE '2024-06-01', ref_month) AS x, sum(premium) AS y
    FROM portfolio_broker
    GROUP BY ALL
)
WHERE root_id IS NOT NULL AND y IS NOT NULL AND x BETWEEN 0 AND 11
GROUP BY root_id
HAVING count(*) >= 3
