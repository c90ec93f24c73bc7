-- uses: due_alerts
-- Holds as long as deadlines fall on their own day, so that no run blocks a later one.
SELECT
    run_date,
    user_id,
    sha256(concat_ws('|', alert_id, user_id, run_date))[:32]::UUID::VARCHAR AS publication_id,
    run_date + INTERVAL 8 HOUR AS created_at,
    due_at
FROM due_alerts
JOIN staff_users AS users ON active = 1 AND phone IS NOT NULL
WHERE alert_id = 19 AND run_date BETWEEN DATE '2025-06-18' AND DATE '2025-06-30' AND NOT EXISTS (
    FROM alert_publications AS sent
    WHERE sent.alert_id = 19 AND sent.user_id = users.user_id AND sent.due_at >= run_date
)
