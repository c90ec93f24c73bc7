-- uses: motor_budget
FROM motor_budget WHERE ref_month BETWEEN DATE '2025-01-01' AND DATE '2025-05-01'
