-- uses: snapshot_statuses, current_brokers
SELECT
    advisor_id,
    count(*) AS proposals,
    count(*) FILTER (outcome = 'EMITIDA') AS issued,
    count(*) FILTER (outcome = 'PENDENTE') AS pending,
    count(*) FILTER (outcome = 'RECUSADA') AS rejected,
    (round(10000 * rejected / proposals) / 100)::DECIMAL(18, 2) AS rejected_pct
FROM (
    SELECT * FROM snapshot_statuses
    QUALIFY snapshot_key = max(snapshot_key) OVER (PARTITION BY proposal_no)
)
LEFT JOIN current_brokers USING (broker_id)
GROUP BY advisor_id
