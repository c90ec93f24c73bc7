-- uses: watched_quotes, eligible_brokers
SELECT
    advisor_id,
    coalesce(seen.roots, 0) AS roots_seen,
    coalesce(eligible.roots, 0) AS roots_eligible,
    if(roots_eligible = 0, 0, round(10000 * roots_seen / roots_eligible) / 100)::DECIMAL(18, 2)
        AS coverage_pct,
    format('{:,.2f}%', coverage_pct::DOUBLE) AS coverage_text
FROM (
    SELECT advisor_id, count(DISTINCT root_id) AS roots
    FROM watched_quotes
    WHERE issue_month = DATE '2025-06-01'
    GROUP BY ALL
) AS seen
FULL JOIN (
    SELECT advisor_id, count(DISTINCT root_id) AS roots FROM eligible_brokers GROUP BY ALL
) AS eligible USING (advisor_id)
WHERE advisor_id IS NOT NULL
