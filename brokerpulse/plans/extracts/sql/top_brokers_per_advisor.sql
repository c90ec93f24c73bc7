SELECT *, row_number() OVER (PARTITION BY advisor_id ORDER BY premium_total DESC, broker_id)::INTEGER AS place
FROM (
    SELECT advisor_id, broker_id, coalesce(sum(premium_total), 0)::DECIMAL(18, 2) AS premium_total
    FROM premium_monthly
    WHERE advisor_id IS NOT NULL AND broker_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
