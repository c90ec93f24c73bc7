-- uses: report_periods, folded_premium
SELECT
    ref_month, broker_id, line, sector,
    if(bool_or(period = 'cur_ly'), max(COLUMNS('^sum_(.*)')) FILTER (period = 'cur_ly'), 0) AS "\1_cur_ly",
    if(bool_or(period = 'prev'), max(COLUMNS('^sum_(.*)')) FILTER (period = 'prev'), 0) AS "\1_prev",
    if(bool_or(period = 'prev_ly'), max(COLUMNS('^sum_(.*)')) FILTER (period = 'prev_ly'), 0) AS "\1_prev_ly",
    if(bool_or(period = 'ytd'), max(COLUMNS('^sum_(.*)')) FILTER (period = 'ytd'), 0) AS "\1_ytd",
    if(bool_or(period = 'ytd_ly'), max(COLUMNS('^sum_(.*)')) FILTER (period = 'ytd_ly'), 0) AS "\1_ytd_ly"
FROM (
    SELECT
        p.ref_month, broker_id, line, sector, period,
        sum(COLUMNS('.*premium.*'))::DECIMAL(18, 2) AS "sum_\0",
        sum(COLUMNS('.*policies.*|.*endorsements'))::BIGINT AS "sum_\0"
    FROM folded_premium AS fact
    JOIN report_periods AS p ON fact.ref_month BETWEEN first_month AND last_month
    WHERE period <> 'cur' AND broker_id IS NOT NULL AND line IS NOT NULL AND sector IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
