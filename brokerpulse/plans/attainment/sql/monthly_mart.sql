-- uses: monthly_measures, monthly_targets, report_months
SELECT
    m.ref_month,
    as_of,
    m.* EXCLUDE (ref_month),
    if(t.sector IS NULL, 0, COLUMNS('avg_ticket|(conversion|refusal)_pct|_(needed|base|uplift|pace)$'))
FROM monthly_measures AS m
JOIN report_months USING (ref_month)
LEFT JOIN monthly_targets AS t
    ON t.ref_month = m.ref_month
    AND t.sector = m.sector
    AND t.broker_id IS NOT DISTINCT FROM m.broker_id
    AND t.advisor_id IS NOT DISTINCT FROM m.advisor_id
    AND t.branch_id IS NOT DISTINCT FROM m.branch_id
    AND t.territory_id IS NOT DISTINCT FROM m.territory_id
