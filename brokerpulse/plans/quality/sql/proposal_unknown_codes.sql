SELECT snapshot_key, column_name, code, count(*) AS row_count
FROM (
    SELECT
        snapshot_key,
        unnest(['document_key', 'state_key', 'supplement_key']) AS column_name,
        unnest(['parameter', 'quote_state', 'supplement']) AS list_name,
        unnest([document_key, state_key, supplement_key]) AS code
    FROM proposal_fact
)
ANTI JOIN code_lists USING (list_name, code)
GROUP BY ALL
