SELECT user_id, user_name
FROM staff_users
WHERE active = 1 AND user_id NOT IN (
    SELECT user_id FROM alert_publications WHERE created_at >= TIMESTAMP '2025-06-11 08:00:00'
)
