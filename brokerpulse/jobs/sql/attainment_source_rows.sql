-- uses: attainment_mart, report_periods
-- uses: folded_premium, folded_quotes, folded_renewals, motor_budget
SELECT facts.*, period, CASE
    WHEN fact = 'premium_monthly' AND period = 'cur' THEN NULL
    WHEN broker_id IS NULL OR line IS NULL OR sector IS NULL THEN 'null_key'
    WHEN fact = 'broker_budget' AND broker_id NOT IN (SELECT broker_id FROM broker_hierarchy)
        THEN 'unknown_broker'
    WHEN has_row IS NULL THEN 'no_row'
END AS reason
FROM (
    SELECT 'premium_monthly' AS fact, * FROM folded_premium
    UNION ALL BY NAME SELECT 'quote_daily' AS fact, * FROM folded_quotes
    UNION ALL BY NAME SELECT 'renewal_monthly' AS fact, * FROM folded_renewals
    UNION ALL BY NAME SELECT 'broker_budget' AS fact, * FROM motor_budget
) AS facts
JOIN report_periods AS p
    ON p.ref_month = DATE '2025-06-01' AND facts.ref_month BETWEEN first_month AND last_month
LEFT JOIN (SELECT DISTINCT broker_id, line, sector, true AS has_row FROM attainment_mart)
    USING (broker_id, line, sector)
WHERE CASE fact
    WHEN 'renewal_monthly' THEN period IN ('cur', 'prev')
    WHEN 'broker_budget' THEN period IN ('cur', 'ytd')
    ELSE true
END
