SELECT
    ref_month,
    CASE
        WHEN issue_date IS NULL THEN 'undated'
        WHEN loaded_at::DATE > issue_date + 7 THEN 'late'
        WHEN loaded_at::DATE > issue_date + 1 THEN 'delayed'
        WHEN loaded_at::DATE >= issue_date THEN 'prompt'
        ELSE 'early'
    END AS arrival,
    count(*) AS row_count
FROM quote_daily
GROUP BY ALL
