SELECT day::DATE AS day
FROM range(DATE '2000-01-01', DATE '2040-01-01', INTERVAL 1 DAY) AS days (day)
