WITH monthly AS (
    SELECT broker_id, ref_month, coalesce(sum(COLUMNS(['premium', 'premium_ytd'])), 0)
    FROM portfolio_broker
    GROUP BY ALL
)
SELECT
    m.broker_id,
    m.ref_month,
    m.premium_ytd::DECIMAL(18, 2) AS delivered_ytd,
    sum(earlier.premium)::DECIMAL(18, 2) AS computed_ytd,
    (delivered_ytd - computed_ytd)::DECIMAL(18, 2) AS difference
FROM monthly AS m
JOIN monthly AS earlier
    ON earlier.broker_id = m.broker_id
    AND earlier.ref_month BETWEEN make_date(year(m.ref_month), 1, 1) AND m.ref_month
GROUP BY m.broker_id, m.ref_month, m.premium_ytd
HAVING difference <> 0
