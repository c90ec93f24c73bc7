SELECT broker_id, ref_month, root_id, advisor_id, branch_id, territory_id
FROM hierarchy_history
QUALIFY row_number() OVER (
    PARTITION BY broker_id, ref_month
    ORDER BY root_id DESC NULLS LAST, advisor_id DESC NULLS LAST,
        branch_id DESC NULLS LAST, territory_id DESC NULLS LAST
) = 1
