-- uses: broker_month_premium
SELECT broker_id, premium_total, ref_month
FROM broker_month_premium
QUALIFY row_number() OVER (PARTITION BY broker_id ORDER BY premium_total DESC, ref_month DESC) = 1
