-- uses: current_brokers
SELECT
    broker_id,
    coalesce(q.broker_name, h.broker_name) AS broker_name,
    coalesce(sum(effort_total), 0)::BIGINT AS effort_total
FROM quote_daily AS q LEFT JOIN current_brokers AS h USING (broker_id)
GROUP BY broker_id, q.broker_name, h.broker_name
