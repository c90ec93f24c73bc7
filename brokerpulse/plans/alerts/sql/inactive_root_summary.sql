-- uses: inactive_roots, like_for_like_average, peak_quote_month
SELECT
    root_id,
    max(advisor_id) AS advisor_id,
    max(broker_id) AS broker_id,
    max(broker_name) AS broker_name,
    sum(coalesce(daily_avg, 0))::BIGINT AS daily_avg,
    max(peak_month) AS peak_month,
    sum(coalesce(peak_quotes, 0))::BIGINT AS peak_quotes,
    sum(coalesce(prev_quotes, 0))::BIGINT AS prev_quotes
FROM inactive_roots
LEFT JOIN like_for_like_average USING (root_id, advisor_id)
LEFT JOIN peak_quote_month USING (root_id, advisor_id)
GROUP BY root_id
