-- uses: watched_quotes, observed_business_days
SELECT
    root_id, advisor_id, day_count,
    count(DISTINCT issue_month) AS month_count,
    sum(quotes)::BIGINT AS total_quotes,
    trunc(total_quotes / month_count)::BIGINT AS monthly_avg,
    trunc(total_quotes / day_count)::BIGINT AS daily_avg
FROM (
    SELECT
        root_id, advisor_id, issue_month,
        sum(effort_total) AS quotes,
        (FROM observed_business_days) AS day_count,
        row_number() OVER (
            PARTITION BY root_id, issue_month ORDER BY issue_date, advisor_id NULLS FIRST
        ) AS place
    FROM watched_quotes
    WHERE isodow(issue_date) <= 5
    GROUP BY root_id, advisor_id, issue_month, issue_date
)
WHERE place <= day_count
GROUP BY root_id, advisor_id, day_count
