-- uses: folded_quotes
SELECT
    ref_month, broker_id, line, sector,
    count(*) AS row_count,
    sum(COLUMNS('^quote_premium_'))::DECIMAL(18, 2),
    sum(COLUMNS('^quotes_|effort_|^proposals_|^quote_policies'))::BIGINT
FROM folded_quotes
GROUP BY ALL
