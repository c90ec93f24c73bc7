SELECT DISTINCT proposal_no, snapshot_key, document_key, state_key, issued_at
FROM proposal_fact AS document
WHERE snapshot_key = 20250630 OR snapshot_key < 20250630 AND NOT EXISTS (
    FROM proposal_fact WHERE snapshot_key = 20250630 AND proposal_no = document.proposal_no
)
