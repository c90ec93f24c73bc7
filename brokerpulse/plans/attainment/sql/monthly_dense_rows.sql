-- uses: summed_premium, monthly_missing_keys, current_brokers, channel_list
SELECT * FROM summed_premium
UNION ALL BY NAME
SELECT
    * EXCLUDE (agreement_id, rating),
    0 AS new_policy_premium, 0 AS new_endorsement_premium, 0 AS renewal_policy_premium,
    0 AS renewal_endorsement_premium, 0 AS premium_total, 0 AS new_policies, 0 AS new_endorsements,
    0 AS renewal_policies, 0 AS renewal_endorsements, 0 AS policies_total,
    0 AS forecast_first_week, 0 AS forecast_no_monday, 0 AS forecast_with_monday,
    0 AS forecast_individual, 0 AS forecast_truck, 0 AS forecast_fleet, 0 AS forecast_total
FROM monthly_missing_keys
LEFT JOIN current_brokers USING (broker_id)
LEFT JOIN channel_list USING (agreement_id)
