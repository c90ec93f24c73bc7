-- uses: folded_premium
SELECT ref_month, broker_id, line, sector, branch_id, premium_total
FROM folded_premium
WHERE territory_id IS NULL AND broker_id IS NOT NULL
