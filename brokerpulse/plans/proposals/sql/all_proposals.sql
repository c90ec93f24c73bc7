-- uses: decoded_documents
SELECT DISTINCT
    snapshot_key, source_system, proposal_no, quote_no, proposal_date, status,
    supplement_type, supplement_name, business_line, issued_at
FROM decoded_documents
WHERE state_known AND document_name = 'PROPUESTA'
