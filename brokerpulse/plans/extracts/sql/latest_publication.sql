SELECT * FROM alert_publications ORDER BY created_at DESC, publication_id DESC LIMIT 1
