-- uses: report_months, channel_list
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY broker_id
        ORDER BY ref_month DESC, broker_name DESC NULLS LAST, root_id DESC NULLS LAST,
            advisor_id DESC NULLS LAST, advisor_name DESC NULLS LAST, branch_id DESC NULLS LAST,
            branch_name DESC NULLS LAST, territory_id DESC NULLS LAST,
            territory_name DESC NULLS LAST, agreement_id DESC NULLS LAST
    ) AS recency
    FROM hierarchy_history
),
first_pass AS (
    SELECT m.ref_month, broker_id, recency, territory_id
    FROM report_months AS m
    JOIN ranked AS h ON h.ref_month BETWEEN DATE '2025-01-01' AND m.ref_month
    QUALIFY row_number() OVER (PARTITION BY m.ref_month, broker_id ORDER BY recency) = 1
),
choices AS (
    SELECT
        ref_month,
        broker_id,
        if(territory_id IS NULL, 2, 1) AS lookup_pass,
        if(territory_id IS NULL, 1, recency) AS recency
    FROM (
        SELECT unnest((SELECT list(ref_month) FROM report_months)) AS ref_month, broker_id
        FROM ranked WHERE recency = 1
    )
    LEFT JOIN first_pass USING (ref_month, broker_id)
)
SELECT
    choices.ref_month, broker_id, lookup_pass, h.ref_month AS snapshot_month,
    h.* EXCLUDE (broker_id, ref_month, agreement_id, recency),
    channel_list.* EXCLUDE (agreement_id)
FROM choices
JOIN ranked AS h USING (broker_id, recency)
LEFT JOIN channel_list USING (agreement_id)
