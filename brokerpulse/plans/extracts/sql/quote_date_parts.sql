-- uses: folded_quotes
SELECT
    broker_id, line, sector, issue_date,
    strftime(issue_date, '%Y%m%d') AS date_key,
    strftime(issue_date, '%m/%Y') AS month_label,
    day(issue_date)::INTEGER AS day_of_month,
    dayofweek(issue_date)::INTEGER + 1 AS weekday,
    date_trunc('month', issue_date)::DATE AS month_start,
    last_day(issue_date) AS month_end,
    issue_date - 7 AS week_before,
    (issue_date - INTERVAL 1 MONTH)::DATE AS month_before,
    (issue_date - INTERVAL 1 YEAR)::DATE AS year_before,
    (DATE '2025-06-17' - issue_date)::INTEGER AS age_days,
    date_trunc('minute', loaded_at) AS load_minute
FROM folded_quotes
