-- uses: pending_publications, alert_digest, advisor_coverage
WITH configured AS (
    SELECT *
    FROM (
        SELECT alert_id, generate_subscripts(variables, 1) AS place, unnest(variables, recursive := true)
        FROM alert_rules
    )
    QUALIFY place = min(place) OVER (PARTITION BY alert_id, variable_id)
),
newest_image AS (
    SELECT url
    FROM (SELECT unnest(images, recursive := true) FROM alert_rules WHERE alert_id = 19)
    ORDER BY image_id DESC NULLS LAST, url DESC NULLS LAST
    LIMIT 1
)
SELECT
    alert_id, user_id, variable_id, variable_name,
    CASE
        WHEN variable_id = 8 THEN if(alert_id IN (2, 15), '07/2025', '06/2025')
        WHEN variable_id = 39 THEN first_name
        WHEN variable_id = 28 AND alert_id = 19 THEN (FROM newest_image)
        WHEN variable_id = 40 AND alert_id IN (7, 18, 19) THEN coalesce(digest, '')
        WHEN variable_id = 41 AND alert_id IN (18, 19) THEN coalesce(roots_seen::VARCHAR, '0')
        WHEN variable_id = 42 AND alert_id IN (18, 19) THEN coalesce(coverage_text, '0.00%')
        ELSE ''
    END AS variable_value,
    check_empty
FROM pending_publications
JOIN configured USING (alert_id)
LEFT JOIN alert_digest ON alert_digest.advisor_id = tax_id
LEFT JOIN advisor_coverage ON advisor_coverage.advisor_id = tax_id
