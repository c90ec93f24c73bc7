-- uses: monthly_dense_rows, monthly_replacements
SELECT * FROM monthly_dense_rows WHERE territory_id IS NOT NULL
UNION ALL BY NAME
SELECT * EXCLUDE (lookup_pass, snapshot_month)
FROM (
    SELECT ref_month, broker_id, line, sector, COLUMNS('service|premium|policies|endors|forecast')
    FROM monthly_dense_rows
    WHERE territory_id IS NULL
)
LEFT JOIN monthly_replacements USING (ref_month, broker_id)
