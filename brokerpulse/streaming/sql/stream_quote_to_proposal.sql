-- uses: decoded_documents
SELECT
    q.quote_no,
    q.issued_at AS quoted_at,
    min(p.issued_at) AS proposed_at,
    min(p.issued_at) IS NOT NULL AS converted
FROM (FROM decoded_documents WHERE document_name = 'COTIZACION') AS q
LEFT JOIN (FROM decoded_documents WHERE document_name = 'PROPUESTA') AS p
    ON p.quote_no = q.quote_no AND p.issued_at BETWEEN q.issued_at AND q.issued_at + INTERVAL 720 HOUR
WHERE q.quote_no IS NOT NULL AND q.issued_at IS NOT NULL
GROUP BY ALL
