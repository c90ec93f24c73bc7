-- Amounts are divided as whole cents, which makes each rounding exact.
WITH cents AS (
    SELECT
        root_id, root_name, COLUMNS('^(advisor|branch|territory|channel.|service)_'), ref_month,
        sum(COLUMNS('^policies'))::BIGINT,
        (100 * sum(COLUMNS('^(premium|cancelled|last_year|budget|forecast)')))::HUGEINT
    FROM portfolio_broker
    GROUP BY ALL
)
SELECT
    COLUMNS('_(id|name)$'),
    NULL::VARCHAR AS sector,
    ref_month,
    last_day(ref_month) AS as_of,
    coalesce(policies, 0) AS policies,
    coalesce(COLUMNS('^(premium|cancelled|last_year|budget|forecast)$') / 100, 0)::DECIMAL(18, 2),
    coalesce(round(premium / nullif(policies, 0)) / 100, 0)::DECIMAL(18, 2) AS avg_ticket,
    coalesce(round(1000 * premium / nullif(budget, 0)) / 10, 0)::DECIMAL(18, 1) AS attainment_pct,
    coalesce(round(1000 * forecast / nullif(budget, 0)) / 10, 0)::DECIMAL(18, 1) AS forecast_pct,
    coalesce(round(1000 * (premium - last_year) / nullif(last_year, 0)) / 10, 0)::DECIMAL(18, 1)
        AS growth_pct,
    coalesce(abs(round(1000 * cancelled / nullif(premium, 0))) / 10, 0)::DECIMAL(18, 1)
        AS cancellation_pct,
    (attainment_pct < 100)::INTEGER AS below_target,
    (growth_pct < 0)::INTEGER AS declining,
    coalesce(policies_ytd, 0) AS policies_ytd,
    coalesce(COLUMNS('^(premium|cancelled|last_year|budget|forecast)_ytd') / 100, 0)::DECIMAL(18, 2),
    coalesce(round(premium_ytd / nullif(policies_ytd, 0)) / 100, 0)::DECIMAL(18, 2) AS avg_ticket_ytd,
    coalesce(round(1000 * premium_ytd / nullif(budget_ytd, 0)) / 10, 0)::DECIMAL(18, 1)
        AS attainment_pct_ytd,
    coalesce(round(1000 * forecast_ytd / nullif(budget_ytd, 0)) / 10, 0)::DECIMAL(18, 1)
        AS forecast_pct_ytd,
    coalesce(round(1000 * (premium_ytd - last_year_ytd) / nullif(last_year_ytd, 0)) / 10, 0)
        ::DECIMAL(18, 1) AS growth_pct_ytd,
    coalesce(abs(round(1000 * cancelled_ytd / nullif(premium_ytd, 0))) / 10, 0)::DECIMAL(18, 1)
        AS cancellation_pct_ytd,
    (attainment_pct_ytd < 100)::INTEGER AS below_target_ytd,
    (growth_pct_ytd < 0)::INTEGER AS declining_ytd
FROM cents
