-- uses: monthly_mart
SELECT
    ref_month, territory_id, sector,
    count(*) AS mart_rows,
    coalesce(sum(COLUMNS('^premium_total(_prev_ly|_ytd|_ytd_ly)?$|^budget')), 0)::DECIMAL(18, 2),
    coalesce(sum(COLUMNS('^quotes_net(_ytd)?$|^renewed$|_needed$')), 0)::BIGINT
FROM monthly_mart
GROUP BY ALL
