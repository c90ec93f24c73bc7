-- uses: report_periods, folded_renewals
SELECT
    ref_month, broker_id, line, sector,
    if(bool_or(period = 'cur'), max(COLUMNS('^sum_(.*)')) FILTER (period = 'cur'), 0) AS "\1",
    if(bool_or(period = 'prev'), max(COLUMNS('^sum_(.*ed)$')) FILTER (period = 'prev'), 0) AS "\1_prev"
FROM (
    SELECT
        p.ref_month, broker_id, line, sector, period,
        sum(COLUMNS('.*ed$|.*_partial'))::BIGINT AS "sum_\0",
        sum(COLUMNS('.*_premium'))::DECIMAL(18, 2) AS "sum_\0"
    FROM folded_renewals AS fact
    JOIN report_periods AS p ON fact.ref_month BETWEEN first_month AND last_month
    WHERE period IN ('cur', 'prev')
        AND broker_id IS NOT NULL AND line IS NOT NULL AND sector IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
