-- uses: folded_premium
SELECT
    sha256(concat_ws(
        '|', ref_month, coalesce(broker_id::VARCHAR, 'null'), coalesce(line, 'null'), coalesce(sector, 'null')
    ))[:32]::UUID::VARCHAR AS key_id,
    round(premium_total)::DECIMAL(18, 0) AS whole_premium,
    (round((100 * premium_total)::HUGEINT / nullif(policies_total, 0)) / 100)::DECIMAL(18, 2)
        AS premium_per_policy,
    trunc(new_endorsements / nullif(new_policies, 0))::BIGINT AS endorsements_per_policy,
    abs(coalesce(premium_total, 0) - coalesce(list_sum([*COLUMNS('_premium$')]), 0))::DECIMAL(18, 2)
        AS unexplained_premium
FROM folded_premium
