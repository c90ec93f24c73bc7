-- uses: monthly_base, monthly_premium_periods, monthly_quote_periods
-- uses: monthly_budget_periods, monthly_renewal_periods
SELECT
    base.* EXCLUDE (leads),
    if(leads AND p.line IS NOT NULL, COLUMNS(p.* EXCLUDE (ref_month, broker_id, line, sector)), 0),
    if(leads AND q.line IS NOT NULL, COLUMNS(q.* EXCLUDE (ref_month, broker_id, line, sector)), 0),
    if(leads AND b.line IS NOT NULL, COLUMNS(b.* EXCLUDE (ref_month, broker_id, line, sector)), 0),
    if(leads AND r.line IS NOT NULL, COLUMNS(r.* EXCLUDE (ref_month, broker_id, line, sector)), 0)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ref_month, broker_id, line, sector
        ORDER BY broker_name NULLS FIRST, root_id NULLS FIRST, advisor_id NULLS FIRST,
            advisor_name NULLS FIRST, branch_id NULLS FIRST, branch_name NULLS FIRST,
            territory_id NULLS FIRST, territory_name NULLS FIRST,
            channel1_id NULLS FIRST, channel1_name NULLS FIRST,
            channel2_id NULLS FIRST, channel2_name NULLS FIRST,
            channel3_id NULLS FIRST, channel3_name NULLS FIRST,
            channel4_id NULLS FIRST, channel4_name NULLS FIRST,
            service_type_id NULLS FIRST, service_name NULLS FIRST
    ) = 1 AS leads
    FROM monthly_base
) AS base
LEFT JOIN monthly_premium_periods AS p USING (ref_month, broker_id, line, sector)
LEFT JOIN monthly_quote_periods AS q USING (ref_month, broker_id, line, sector)
LEFT JOIN monthly_budget_periods AS b USING (ref_month, broker_id, line, sector)
LEFT JOIN monthly_renewal_periods AS r USING (ref_month, broker_id, line, sector)
