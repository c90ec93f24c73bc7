SELECT
    COLUMNS('_id$|_name$'), COLUMNS('premium')::DECIMAL(18, 2), COLUMNS('policies|endorsements')::BIGINT
FROM (
    SELECT DISTINCT
        broker_id, root_id, advisor_id, branch_id, territory_id,
        NULL::BIGINT AS service_type_id, NULL::VARCHAR AS service_name,
        0 AS new_policy_premium, 0 AS new_endorsement_premium, 0 AS renewal_policy_premium,
        0 AS renewal_endorsement_premium, 0 AS premium_total, 0 AS new_policies,
        0 AS new_endorsements, 0 AS renewal_policies, 0 AS renewal_endorsements, 0 AS policies_total
    FROM broker_hierarchy
)
