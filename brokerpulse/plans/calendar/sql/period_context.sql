-- uses: calendar_days, business_calendar
WITH counted AS (
    SELECT
        as_of,
        count(*) FILTER (working AND day <= as_of)::INTEGER AS business_days_elapsed,
        count(*) FILTER (working AND day > as_of)::INTEGER AS business_days_left,
        count(*) FILTER (working)::INTEGER AS business_days_total,
        count(*) FILTER (working AND isodow(day) > 1 AND day <= as_of)::INTEGER AS tue_fri_elapsed,
        count(*) FILTER (working AND isodow(day) > 1 AND day > as_of)::INTEGER AS tue_fri_left,
        count(*) FILTER (isodow(day) IN (6, 7, 1) AND day <= as_of)::INTEGER AS sat_mon_elapsed,
        count(*) FILTER (isodow(day) IN (6, 7, 1) AND day >= as_of)::INTEGER AS sat_mon_left
    FROM (SELECT DISTINCT issue_date AS as_of FROM quote_daily)
    JOIN (SELECT day, day IN (FROM business_calendar) AS working FROM calendar_days)
        ON last_day(day) = last_day(as_of)
    GROUP BY ALL
)
SELECT
    as_of,
    date_trunc('month', as_of)::DATE AS month_start,
    last_day(as_of) AS month_end,
    make_date(year(as_of), 1, 1) AS year_start,
    (month_start - INTERVAL 1 MONTH)::DATE AS prev_month_start,
    (month_start - INTERVAL 1 YEAR)::DATE AS month_start_ly,
    last_day(month_end + 1) AS next_month_end,
    strftime(month_start, '%Y%m%d') AS month_start_key,
    strftime(month_end, '%Y%m%d') AS month_end_key,
    strftime(next_month_end, '%Y%m%d') AS next_month_end_key,
    strftime(as_of, '%Y%m')::INTEGER AS year_month,
    * EXCLUDE (as_of)
FROM counted
