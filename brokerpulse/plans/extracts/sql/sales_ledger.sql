SELECT 'motor' AS book, ref_month, broker_id, root_id, premium_total AS premium FROM premium_monthly
UNION ALL
SELECT 'life', ref_month, broker_id, root_id, premium FROM portfolio_broker
