-- uses: renewal_target_list
SELECT
    territory_id,
    strftime(ref_month, '%Y%m')::INTEGER AS year_month,
    coalesce(sum(renewal_policies), 0)::BIGINT AS renewal_policies,
    renewal_pct
FROM premium_monthly LEFT JOIN renewal_target_list USING (territory_id, ref_month)
GROUP BY ALL
