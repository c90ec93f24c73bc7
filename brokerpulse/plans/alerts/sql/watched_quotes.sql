-- uses: eligible_brokers
SELECT *, date_trunc('month', issue_date)::DATE AS issue_month
FROM quote_daily
WHERE ref_month > DATE '2024-06-16' AND broker_id IN (SELECT broker_id FROM eligible_brokers)
