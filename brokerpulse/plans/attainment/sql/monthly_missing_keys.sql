-- uses: report_months, folded_premium, folded_quotes, folded_renewals, motor_budget
SELECT m.ref_month, broker_id, line, sector
FROM report_months AS m
JOIN (
    SELECT ref_month, broker_id, line, sector FROM folded_premium
    UNION SELECT ref_month, broker_id, line, sector FROM folded_quotes
    UNION SELECT ref_month, broker_id, line, sector FROM folded_renewals
) AS seen ON seen.ref_month BETWEEN DATE '2024-01-01' AND m.ref_month
UNION
SELECT ref_month, broker_id, line, sector FROM motor_budget JOIN report_months USING (ref_month)
UNION
SELECT ref_month, broker_id, 'AUTOMOVEL', 'INDETERMINADO'
FROM (
    SELECT unnest((SELECT list(ref_month) FROM report_months)) AS ref_month, broker_id
    FROM broker_hierarchy
    EXCEPT
    SELECT ref_month, broker_id FROM premium_monthly
)
EXCEPT
SELECT ref_month, broker_id, line, sector FROM folded_premium
