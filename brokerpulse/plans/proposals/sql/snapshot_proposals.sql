-- uses: all_proposals
FROM all_proposals WHERE snapshot_key = 20250630 AND source_system = 'CORE' AND business_line = 'AUT'
