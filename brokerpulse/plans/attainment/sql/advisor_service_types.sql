SELECT tax_id AS advisor_id, max(service_type_id) AS advisor_type
FROM staff_users
WHERE active = 1 AND role_code = 2
GROUP BY ALL
