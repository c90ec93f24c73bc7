-- uses: folded_quotes
SELECT
    broker_id, line, sector, issue_date, quotes_refused, quotes_net,
    if(repaired, quotes_refused + quotes_net, quotes_total) AS quotes_total,
    repaired
FROM (
    SELECT *, coalesce(quotes_refused + quotes_net <> quotes_total, false) AS repaired
    FROM folded_quotes
)
