WITH produced AS (
    SELECT
        broker_id,
        sum(premium_total) AS premium,
        min(ref_month) OVER (PARTITION BY broker_id) AS cohort_month,
        datediff('month', cohort_month, ref_month) AS age_months
    FROM premium_monthly
    WHERE broker_id IS NOT NULL
    GROUP BY broker_id, ref_month
    HAVING premium > 0
),
ages AS (
    SELECT *, unnest(generate_series(0, datediff('month', cohort_month, latest)))::INTEGER AS age_months
    FROM (
        SELECT
            cohort_month,
            count(DISTINCT broker_id) AS cohort_size,
            (SELECT max(ref_month) FROM premium_monthly) AS latest
        FROM produced
        GROUP BY cohort_month
    )
)
SELECT
    cohort_month, ages.age_months, cohort_size,
    count(broker_id) AS producing,
    coalesce(sum(premium), 0)::DECIMAL(18, 2) AS premium_total
FROM ages LEFT JOIN produced USING (cohort_month, age_months)
GROUP BY ALL
