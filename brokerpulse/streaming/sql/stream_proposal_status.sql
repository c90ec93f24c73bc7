-- uses: motor_statuses
FROM motor_statuses
