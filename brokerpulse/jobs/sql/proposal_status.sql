-- uses: motor_statuses
SELECT * EXCLUDE (snapshot_key) FROM motor_statuses WHERE snapshot_key = 20250630
