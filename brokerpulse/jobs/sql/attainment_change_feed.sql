-- uses: first_night_mart, attainment_mart
WITH figures AS (
    FROM (
        SELECT night, COLUMNS('_id$|_name$|^line$|^sector$'),
            COLUMNS(lambda name: NOT regexp_matches(
                name, '_id$|_name$|^(night|line|sector|ref_month|as_of|quotes_uplift)$'
            ))::DECIMAL(24, 4)
        FROM (SELECT 1 AS night, * FROM first_night_mart UNION ALL SELECT 2, * FROM attainment_mart)
    )
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (
        COLUMNS(lambda name: NOT regexp_matches(name, '_id$|_name$|^(night|line|sector)$'))
    ))
)
SELECT * EXCLUDE (night, figure),
    if(min(night) = 2, 'insert', 'update') AS change_type,
    max(figure) FILTER (night = 1) AS old_value,
    max(figure) FILTER (night = 2) AS new_value
FROM figures
GROUP BY ALL
HAVING max(night) = 2 AND old_value IS DISTINCT FROM new_value
