-- uses: all_rejections
FROM all_rejections WHERE snapshot_key = 20250630 AND source_system = 'CORE' AND business_line = 'AUT'
