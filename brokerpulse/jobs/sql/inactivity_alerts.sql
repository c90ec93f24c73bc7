-- uses: new_outbox_rows, publication_variables
SELECT
    publication_id, alert_id, user_id, title, template, created_at, due_at, active,
    variable_id, variable_name, variable_value, check_empty
FROM new_outbox_rows JOIN publication_variables USING (alert_id, user_id)
WHERE alert_id = 19
