SELECT
    fact.* REPLACE (
        upper(rtrim(source_system, ' ')) AS source_system,
        upper(rtrim(business_line, ' ')) AS business_line
    ),
    issued_at::DATE AS proposal_date,
    upper(rtrim(kind.code_name, ' ')) AS document_name,
    state.code IS NOT NULL AS state_known,
    upper(rtrim(state.code_name, ' ')) AS status,
    coalesce(upper(rtrim(decision.code_name, ' ')) = 'RECHAZADA', false) AS rejects,
    supplement.supplement_type,
    supplement.code_name AS supplement_name
FROM proposal_fact AS fact
LEFT JOIN (FROM code_lists WHERE list_name = 'parameter') AS kind ON kind.code = document_key
LEFT JOIN (FROM code_lists WHERE list_name = 'quote_state') AS state ON state.code = state_key
LEFT JOIN (FROM code_lists WHERE list_name = 'parameter') AS decision ON decision.code = state_key
LEFT JOIN (FROM code_lists WHERE list_name = 'supplement') AS supplement
    ON supplement.code = supplement_key
