SELECT DATE '2025-06-01' AS ref_month, DATE '2025-06-01' AS as_of
