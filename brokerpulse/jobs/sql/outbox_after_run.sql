-- uses: new_outbox_rows
FROM alert_publications
UNION ALL
FROM new_outbox_rows WHERE alert_id = 19
