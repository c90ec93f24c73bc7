-- uses: broker_month_premium
SELECT broker_id, string_agg(strftime(ref_month, '%m/%Y'), ', ' ORDER BY ref_month) AS months
FROM broker_month_premium
WHERE premium_total > 0
GROUP BY ALL
