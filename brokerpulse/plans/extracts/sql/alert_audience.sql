SELECT user_id, phone IS NOT NULL AS reachable, alert_id
FROM staff_users JOIN alert_rules USING (active)
WHERE active = 1
