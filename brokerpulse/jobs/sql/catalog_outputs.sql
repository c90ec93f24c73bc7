-- uses: monthly_mart, monthly_scorecards, report_months, outbox_after_run, inactivity_alerts
WITH business AS (
    SELECT ref_month, advisor_id, true AS is_motor, premium_total AS premium, budget FROM monthly_mart
    UNION ALL
    SELECT ref_month, advisor_id, false, premium, budget FROM monthly_scorecards
),
advisors AS (
    SELECT
        ref_month, advisor_id, as_of,
        count(*) FILTER (is_motor) AS motor_rows,
        coalesce(sum(premium) FILTER (is_motor), 0)::DECIMAL(18, 2) AS motor_premium,
        coalesce(sum(budget) FILTER (is_motor), 0)::DECIMAL(18, 2) AS motor_budget,
        count(*) FILTER (NOT is_motor) AS life_rows,
        coalesce(sum(premium) FILTER (NOT is_motor), 0)::DECIMAL(18, 2) AS life_premium,
        coalesce(sum(budget) FILTER (NOT is_motor), 0)::DECIMAL(18, 2) AS life_budget
    FROM business JOIN report_months USING (ref_month)
    WHERE ref_month >= DATE '2025-05-01'
    GROUP BY ALL
),
alerted AS (
    SELECT
        date_trunc('month', outbox.created_at)::DATE AS ref_month,
        tax_id AS advisor_id,
        count(DISTINCT outbox.publication_id) AS publications,
        count(resolved.publication_id) AS variable_rows
    FROM outbox_after_run AS outbox
    JOIN staff_users USING (user_id)
    LEFT JOIN inactivity_alerts AS resolved ON resolved.publication_id = outbox.publication_id
    GROUP BY ALL
)
SELECT advisors.*, coalesce(publications, 0) AS publications, coalesce(variable_rows, 0) AS variable_rows
FROM advisors LEFT JOIN alerted USING (ref_month, advisor_id)
