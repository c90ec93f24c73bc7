SELECT
    *,
    sum(premium_total) OVER ()::DECIMAL(18, 2) AS company_premium,
    coalesce(
        round((1000000 * premium_total)::HUGEINT / nullif(100 * company_premium, 0)::HUGEINT) / 100, 0
    )::DECIMAL(18, 2) AS share_pct
FROM (
    SELECT branch_id, coalesce(sum(premium_total), 0)::DECIMAL(18, 2) AS premium_total
    FROM premium_monthly
    GROUP BY ALL
)
