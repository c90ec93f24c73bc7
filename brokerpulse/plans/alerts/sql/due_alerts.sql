-- uses: business_calendar
SELECT day AS run_date, alert_id, day + to_minutes(min(deadline_minute)) AS due_at
FROM (SELECT alert_id, unnest(schedules, recursive := true) FROM alert_rules WHERE active = 1)
JOIN business_calendar ON weekday = dayofweek(day) + 1 OR day_of_month = day(day) OR period_type = 1
WHERE year(day) = 2025
GROUP BY day, alert_id
