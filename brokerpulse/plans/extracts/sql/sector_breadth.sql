-- uses: folded_premium
SELECT ref_month, sectors, count(DISTINCT broker_id) AS brokers
FROM (
    SELECT ref_month, broker_id, count(*) OVER (PARTITION BY ref_month, broker_id) AS sectors
    FROM folded_premium
    WHERE broker_id IS NOT NULL
    GROUP BY ref_month, broker_id, sector
    HAVING sum(premium_total) > 0
)
GROUP BY ALL
