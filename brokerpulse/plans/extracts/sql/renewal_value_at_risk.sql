-- uses: folded_renewals
SELECT
    ref_month, broker_id, line, sector,
    expected - renewed AS outstanding,
    if(expected > 0, round((100 * expected_premium)::HUGEINT / expected) / 100, 0)::DECIMAL(18, 2)
        AS avg_premium,
    (outstanding * avg_premium)::DECIMAL(18, 2) AS value_at_risk
FROM folded_renewals
