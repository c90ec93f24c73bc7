-- uses: folded_premium, folded_renewals
SELECT booked.*, sum(renewed)::BIGINT AS renewed, sum(renewed_premium)::DECIMAL(18, 2) AS renewed_premium
FROM (
    SELECT
        ref_month, broker_id, line, sector,
        sum(renewal_policy_premium)::DECIMAL(18, 2) AS renewal_policy_premium
    FROM folded_premium
    GROUP BY ALL
) AS booked
LEFT JOIN folded_renewals USING (ref_month, broker_id, line, sector)
GROUP BY ALL
