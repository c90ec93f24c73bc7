-- uses: decoded_documents
SELECT snapshot_key, proposal_no, quote_no, issued_at, document_name, status
FROM decoded_documents
WHERE state_known AND document_key IN (SELECT code FROM code_lists WHERE list_name = 'parameter')
