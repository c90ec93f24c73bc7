-- uses: attainment_source_rows, attainment_mart
WITH sourced AS (
    SELECT name || if(period = 'cur', '', '_' || period) AS measure, reason, amount
    FROM (
        SELECT period, reason, sum(COLUMNS(lambda name: NOT regexp_matches(
            name, '_(id|name|month|date|at)$|^(fact|period|reason|line|sector)$'
        )))::DECIMAL(28, 2)
        FROM attainment_source_rows
        GROUP BY ALL
    )
    UNPIVOT (amount FOR name IN (COLUMNS(* EXCLUDE (period, reason))))
),
stored AS (
    FROM (
        SELECT coalesce(sum(COLUMNS(lambda name: NOT regexp_matches(
            name, '_(id|name|month|of|ticket|pct|needed|base|uplift|pace)$|^(line|sector)$'
        ))), 0)::DECIMAL(28, 2)
        FROM attainment_mart
    )
    UNPIVOT (mart_total FOR measure IN (COLUMNS(*)))
)
SELECT measure,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS source_total,
    coalesce(sum(amount) FILTER (reason = 'null_key'), 0)::DECIMAL(28, 2) AS null_key_total,
    coalesce(sum(amount) FILTER (reason = 'unknown_broker'), 0)::DECIMAL(28, 2)
        AS unknown_broker_total,
    coalesce(sum(amount) FILTER (reason = 'no_row'), 0)::DECIMAL(28, 2) AS no_row_total,
    mart_total
FROM stored LEFT JOIN sourced USING (measure)
GROUP BY ALL
