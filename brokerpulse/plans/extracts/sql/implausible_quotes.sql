-- uses: folded_quotes
SELECT
    broker_id, line, sector, issue_date, loaded_at,
    quotes_refused, quotes_net, quotes_total, proposals_total, quote_premium_total
FROM folded_quotes
WHERE issue_date > loaded_at::DATE
    OR quotes_total <= 0 AND quote_premium_total > 0
    OR quotes_net BETWEEN 0 AND proposals_total - 1
