-- uses: all_merged
FROM all_merged WHERE snapshot_key = 20250630 AND source_system = 'CORE' AND business_line = 'AUT'
