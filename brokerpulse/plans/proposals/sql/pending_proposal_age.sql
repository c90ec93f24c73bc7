-- uses: decoded_documents, business_calendar
SELECT
    snapshot_key, proposal_no, pending_since,
    if(pending_since IS NULL OR snapshot_date IS NULL, NULL, (
        SELECT count(*) FROM business_calendar
        WHERE day > pending_since AND day <= least(snapshot_date, DATE '2025-06-17')
    ))::INTEGER AS business_days
FROM (
    SELECT
        snapshot_key,
        proposal_no,
        try_strptime(snapshot_key::VARCHAR, '%Y%m%d')::DATE AS snapshot_date,
        min(proposal_date) AS pending_since
    FROM decoded_documents
    WHERE proposal_no IS NOT NULL AND status IN ('EM ANALISE', 'COM RESTRICAO')
    GROUP BY ALL
)
