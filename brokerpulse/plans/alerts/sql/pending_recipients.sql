-- uses: pending_publications
SELECT alert_id, user_id, tax_id, first_name FROM pending_publications
