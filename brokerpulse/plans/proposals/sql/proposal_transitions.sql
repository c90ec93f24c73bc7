-- uses: snapshot_statuses
SELECT
    now.snapshot_key,
    coalesce(earlier.outcome, 'NOVA') AS from_status,
    now.outcome AS to_status,
    count(*) AS proposals
FROM snapshot_statuses AS now
ASOF LEFT JOIN snapshot_statuses AS earlier
    ON now.proposal_no = earlier.proposal_no AND now.snapshot_key > earlier.snapshot_key
GROUP BY ALL
