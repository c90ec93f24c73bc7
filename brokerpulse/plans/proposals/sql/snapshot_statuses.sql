-- uses: decoded_documents
SELECT
    proposal_no,
    snapshot_key,
    CASE
        WHEN bool_or(status IN ('EM ANALISE', 'COM RESTRICAO')) THEN 'PENDENTE'
        WHEN bool_or(rejects) THEN 'RECUSADA'
        WHEN bool_or(status = 'EMITIDA') THEN 'EMITIDA'
        ELSE 'OUTRA'
    END AS outcome,
    max(broker_id) AS broker_id
FROM decoded_documents
WHERE proposal_no IS NOT NULL
GROUP BY ALL
