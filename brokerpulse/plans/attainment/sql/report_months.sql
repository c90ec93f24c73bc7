-- The months of 2025 so far, each with its as-of date.
SELECT
    make_date(2025, month, 1) AS ref_month,
    least(last_day(make_date(2025, month, 1)), DATE '2025-06-17') AS as_of
FROM range(1, 7) AS months (month)
