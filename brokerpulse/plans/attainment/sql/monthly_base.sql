-- uses: monthly_placed_rows, advisor_service_types
SELECT
    ref_month, broker_id, line, sector,
    COLUMNS('^broker_name|^(root|advisor|branch|territory|channel.|service)_'),
    sum(COLUMNS('premium'))::DECIMAL(18, 2),
    sum(COLUMNS('policies|endorsements'))::BIGINT,
    sum(COLUMNS('^forecast_'))::DECIMAL(18, 2)
FROM (
    SELECT p.* REPLACE (
        coalesce(service_type_id, advisor_type) AS service_type_id,
        coalesce(service_name, code_name) AS service_name
    )
    FROM monthly_placed_rows AS p
    LEFT JOIN advisor_service_types USING (advisor_id)
    LEFT JOIN code_lists
        ON list_name = 'service_type' AND code = coalesce(service_type_id, advisor_type)
)
GROUP BY ALL
