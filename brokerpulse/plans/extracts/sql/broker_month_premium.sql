SELECT broker_id, ref_month, coalesce(sum(premium_total), 0)::DECIMAL(18, 2) AS premium_total
FROM premium_monthly
WHERE broker_id IS NOT NULL
GROUP BY ALL
