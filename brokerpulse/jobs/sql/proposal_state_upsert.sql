SELECT
    proposal_no, state_key, issued_at, broker_id, premium,
    min(snapshot_key) OVER proposal AS first_snapshot,
    snapshot_key AS last_snapshot,
    (count(DISTINCT snapshot_key) OVER proposal)::INTEGER AS snapshot_count
FROM proposal_fact
WHERE proposal_no IS NOT NULL
WINDOW proposal AS (PARTITION BY proposal_no)
QUALIFY row_number() OVER (
    proposal ORDER BY snapshot_key DESC, issued_at DESC NULLS LAST, state_key DESC NULLS LAST,
        broker_id DESC NULLS LAST, premium DESC NULLS LAST
) = 1
