-- uses: business_calendar
WITH days AS (
    SELECT day, row_number() OVER (PARTITION BY last_day(day) ORDER BY day)::INTEGER AS day_no
    FROM business_calendar
    WHERE day <= DATE '2025-06-17'
),
running AS (
    SELECT
        advisor_id, day AS business_date, day_no,
        coalesce(sum(effort_total) FILTER (issue_date <= day), 0)::BIGINT AS effort_mtd
    FROM quote_daily JOIN days ON last_day(day) = last_day(issue_date)
    WHERE advisor_id IS NOT NULL AND issue_date <= DATE '2025-06-17'
    GROUP BY ALL
)
SELECT now.*, earlier.effort_mtd AS effort_mtd_prev
FROM running AS now
LEFT JOIN running AS earlier
    ON earlier.advisor_id = now.advisor_id
    AND earlier.day_no = now.day_no
    AND last_day(earlier.business_date) + 1 = date_trunc('month', now.business_date)
