-- uses: due_alerts
SELECT
    alert_id, user_id, title, template,
    TIMESTAMP '2025-06-18 08:00:00' AS created_at,
    due_at,
    1 AS active,
    tax_id,
    upper(string_split(user_name, ' ')[1]) AS first_name
FROM due_alerts AS due
JOIN alert_rules USING (alert_id)
JOIN staff_users AS users ON users.active = 1 AND phone IS NOT NULL
WHERE run_date = DATE '2025-06-18' AND NOT EXISTS (
    FROM alert_publications AS sent
    WHERE sent.alert_id = due.alert_id AND sent.user_id = users.user_id AND sent.due_at >= run_date
)
