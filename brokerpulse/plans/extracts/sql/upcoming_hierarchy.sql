SELECT * FROM hierarchy_history
WHERE ref_month IN (DATE '2025-06-01', DATE '2025-07-01')
QUALIFY ref_month = max(ref_month) OVER (PARTITION BY broker_id)
