-- uses: snapshot_proposals
SELECT * REPLACE (
    CASE
        WHEN status IN ('COM RESTRICAO', 'EM ANALISE') THEN 'PENDENTE'
        WHEN status = 'RECHAZADA' THEN 'RECUSADA'
        ELSE status
    END AS status
)
FROM snapshot_proposals
