-- uses: all_merged
SELECT
    snapshot_key, source_system, business_line,
    count(*) FILTER (action = 'untouched') AS untouched,
    count(*) FILTER (action = 'protected') AS protected,
    count(*) FILTER (action = 'updated') AS updated,
    count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'updated' AND matches >= 2) AS conflicts
FROM all_merged
WHERE source_system IS NOT NULL AND business_line IS NOT NULL
GROUP BY ALL
