SELECT
    root_id,
    max(issue_date) AS last_issue_date,
    max(loaded_at) AS last_loaded_at,
    max(broker_id) AS newest_broker_id
FROM quote_daily
GROUP BY ALL
