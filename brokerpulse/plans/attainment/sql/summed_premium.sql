-- uses: folded_premium, report_months
SELECT
    ref_month, broker_id, line, sector,
    COLUMNS('^broker_name|^(root|advisor|branch|territory|channel.|service)_'),
    sum(COLUMNS('premium'))::DECIMAL(18, 2),
    sum(COLUMNS('policies|endorsements'))::BIGINT,
    sum(COLUMNS('^forecast_'))::DECIMAL(18, 2)
FROM folded_premium SEMI JOIN report_months USING (ref_month)
GROUP BY ALL
