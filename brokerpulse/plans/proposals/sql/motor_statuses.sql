-- uses: all_merged
SELECT
    snapshot_key, source_system, proposal_no, quote_no, proposal_date,
    CASE
        WHEN status IN ('COM RESTRICAO', 'EM ANALISE') THEN 'PENDENTE'
        WHEN status = 'RECHAZADA' THEN 'RECUSADA'
        ELSE status
    END AS status,
    supplement_type, supplement_name
FROM all_merged
WHERE source_system = 'CORE' AND business_line = 'AUT'
