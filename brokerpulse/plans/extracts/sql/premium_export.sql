-- uses: folded_premium
SELECT
    ref_month AS booking_month, broker_id, line, sector,
    premium_total AS net_premium, policies_total AS policies, DATE '2025-06-17' AS as_of
FROM folded_premium
