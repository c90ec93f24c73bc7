-- uses: watched_quotes
SELECT
    root_id, advisor_id, issue_month AS peak_month, quotes AS peak_quotes,
    coalesce(max(if(issue_month = DATE '2025-05-01', quotes, NULL)) OVER pair, 0) AS prev_quotes
FROM (
    SELECT root_id, advisor_id, issue_month, sum(effort_total)::BIGINT AS quotes
    FROM watched_quotes
    GROUP BY ALL
)
WINDOW pair AS (PARTITION BY root_id, advisor_id)
QUALIFY row_number() OVER (pair ORDER BY quotes DESC NULLS LAST, issue_month DESC NULLS LAST) = 1
