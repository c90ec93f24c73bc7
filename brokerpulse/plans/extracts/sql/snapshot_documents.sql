SELECT * FROM proposal_fact WHERE snapshot_key = 20250630
