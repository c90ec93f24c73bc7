-- uses: broker_month_premium
FROM broker_month_premium WHERE premium_total < 0
