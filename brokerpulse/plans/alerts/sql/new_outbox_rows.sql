-- uses: pending_publications
SELECT
    sha256(concat_ws('|', alert_id, user_id, created_at::DATE))[:32]::UUID::VARCHAR AS publication_id,
    alert_id, title, template, user_id, created_at, due_at, active
FROM pending_publications
