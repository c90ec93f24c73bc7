-- uses: attainment_base, portfolio_scorecard, proposal_status, outbox_after_run, inactivity_alerts
SELECT
    'attainment' AS output_table,
    0 AS rows_before,
    count(*) AS rows_after,
    coalesce(sum(premium_total), 0)::DECIMAL(18, 2) AS control_total
FROM attainment_base
UNION ALL
SELECT 'portfolio_root', 0, count(*), coalesce(sum(premium), 0)::DECIMAL(18, 2) FROM portfolio_scorecard
UNION ALL
SELECT 'proposal_status', 0, count(*), NULL FROM proposal_status
UNION ALL
SELECT 'publication', (SELECT count(*) FROM alert_publications), count(*), NULL FROM outbox_after_run
UNION ALL
SELECT 'publication_variable', 0, count(*), NULL FROM inactivity_alerts
