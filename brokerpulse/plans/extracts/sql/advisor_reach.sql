SELECT ref_month, advisor_id, count(DISTINCT root_id) AS roots
FROM quote_daily
WHERE effort_total > 0
GROUP BY ALL
