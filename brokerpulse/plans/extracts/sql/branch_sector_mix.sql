-- uses: folded_premium
SELECT
    ref_month,
    branch_id,
    sum(if(sector IN ('CAMINHAO', 'INDIVIDUAIS'), coalesce(premium_total, 0), 0))::DECIMAL(18, 2)
        AS targeted_premium,
    sum(if(sector IN ('CAMINHAO', 'INDIVIDUAIS'), 0, coalesce(premium_total, 0)))::DECIMAL(18, 2)
        AS other_premium
FROM folded_premium
GROUP BY ALL
