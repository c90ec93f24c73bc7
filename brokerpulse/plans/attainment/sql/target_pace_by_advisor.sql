-- uses: monthly_targets
SELECT
    advisor_id,
    sector,
    count(*) AS target_rows,
    count(*) FILTER (
        coalesce(quotes_total, 0) < quotes_pace OR coalesce(proposals_total, 0) < proposals_pace
    ) AS lagging_rows,
    coalesce(sum(quotes_total), 0)::BIGINT AS quotes_total,
    coalesce(sum(proposals_total), 0)::BIGINT AS proposals_total,
    sum(quotes_pace)::DECIMAL(18, 4) AS quotes_pace,
    sum(proposals_pace)::DECIMAL(18, 4) AS proposals_pace
FROM monthly_targets
WHERE ref_month = DATE '2025-06-01' AND proposals_needed > 0
GROUP BY ALL
