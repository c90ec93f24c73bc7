-- uses: report_periods, motor_budget
SELECT
    p.ref_month, broker_id, line, sector,
    if(bool_or(period = 'cur'), sum(budget) FILTER (period = 'cur'), 0)::DECIMAL(18, 2) AS budget,
    if(bool_or(period = 'ytd'), sum(budget) FILTER (period = 'ytd'), 0)::DECIMAL(18, 2) AS budget_ytd
FROM motor_budget AS fact
JOIN report_periods AS p ON fact.ref_month BETWEEN first_month AND last_month
WHERE period IN ('cur', 'ytd')
    AND sector IS NOT NULL AND broker_id IN (SELECT broker_id FROM broker_hierarchy)
GROUP BY ALL
