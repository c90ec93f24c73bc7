SELECT
    ref_month,
    branch_id,
    coalesce(round((100 * sum(premium_total))::HUGEINT / nullif(sum(policies_total), 0)) / 100, 0)
        ::DECIMAL(18, 2) AS avg_ticket
FROM premium_monthly
GROUP BY ALL
