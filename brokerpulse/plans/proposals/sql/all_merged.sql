-- uses: all_proposals, all_rejections
SELECT * REPLACE (if(action = 'updated', 'RECHAZADA', status) AS status)
FROM (
    SELECT
        p.*,
        CASE
            WHEN met IS NULL THEN 'untouched'
            WHEN status IS NULL OR status IN ('COM RESTRICAO', 'EM ANALISE') THEN 'protected'
            ELSE 'updated'
        END AS action,
        coalesce(met, 0) AS matches
    FROM all_proposals AS p
    LEFT JOIN (
        SELECT
            snapshot_key, source_system, business_line, proposal_no, quote_no, proposal_date,
            count(*) AS met
        FROM all_rejections
        GROUP BY ALL
    ) USING (snapshot_key, source_system, business_line, proposal_no, quote_no, proposal_date)
)
UNION ALL
SELECT *, 'inserted', 0
FROM all_rejections
ANTI JOIN all_proposals
    USING (snapshot_key, source_system, business_line, proposal_no, quote_no, proposal_date)
