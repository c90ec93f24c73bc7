WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER by_claim AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER by_claim = 1 AS kept,
    sha256(content) AS text_sha256
FROM normalised
WINDOW by_claim AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
