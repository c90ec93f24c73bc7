-- uses: monthly_positions
SELECT * FROM monthly_positions QUALIFY ref_month = max(ref_month) OVER (PARTITION BY broker_id)
