-- uses: summed_premium, advisor_service_types
SELECT p.* EXCLUDE (ref_month) REPLACE (
    coalesce(service_type_id, advisor_type) AS service_type_id,
    coalesce(service_name, code_name) AS service_name
)
FROM summed_premium AS p
LEFT JOIN advisor_service_types USING (advisor_id)
LEFT JOIN code_lists ON list_name = 'service_type' AND code = coalesce(service_type_id, advisor_type)
WHERE ref_month = DATE '2025-06-01'
