-- uses: pending_publications, publication_variables
-- The template is split at its opening braces; a later part may start with a name and a closing one.
WITH parts AS (
    SELECT alert_id, user_id, unnest(split) AS part, generate_subscripts(split, 1) AS place
    FROM (SELECT *, string_split(template, '{') AS split FROM pending_publications)
),
named AS (
    SELECT alert_id, user_id, variable_name || '}' AS opening, coalesce(variable_value, '') AS value
    FROM publication_variables
    WHERE NOT contains(variable_name, '}')
    QUALIFY row_number() OVER (
        PARTITION BY alert_id, user_id, variable_name ORDER BY variable_id NULLS LAST
    ) = 1
),
filled AS (
    SELECT
        parts.alert_id, parts.user_id,
        string_agg(
            if(place = 1, part, coalesce(value || substr(part, length(opening) + 1), '{' || part)),
            '' ORDER BY place
        ) AS message
    FROM parts
    LEFT JOIN named
        ON named.alert_id = parts.alert_id AND named.user_id = parts.user_id AND starts_with(part, opening)
    GROUP BY ALL
),
lacking AS (
    SELECT DISTINCT alert_id, user_id, true AS lacks_value
    FROM publication_variables
    WHERE check_empty = 1 AND coalesce(variable_value, '') = ''
)
SELECT
    alert_id, user_id, phone, title, due_at, message,
    CASE
        WHEN phone = '' THEN 'no_phone'
        WHEN coalesce(message, '') = '' THEN 'no_text'
        WHEN lacks_value THEN 'empty_value'
        ELSE 'ready'
    END AS outcome
FROM pending_publications
JOIN staff_users USING (user_id)
LEFT JOIN filled USING (alert_id, user_id)
LEFT JOIN lacking USING (alert_id, user_id)
