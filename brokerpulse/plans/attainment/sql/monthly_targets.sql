-- uses: monthly_levels, report_months, business_calendar
WITH rated AS (
    SELECT own.* REPLACE (
        if(own.avg_ticket = 0,
            coalesce(nullif(a.avg_ticket, 0), nullif(b.avg_ticket, 0), t.avg_ticket, 0),
            own.avg_ticket) AS avg_ticket,
        if(own.conversion_pct = 0,
            coalesce(nullif(a.conversion_pct, 0), nullif(b.conversion_pct, 0), t.conversion_pct, 0),
            own.conversion_pct) AS conversion_pct,
        if(own.refusal_pct = 0,
            coalesce(nullif(a.refusal_pct, 0), nullif(b.refusal_pct, 0), t.refusal_pct, 0),
            own.refusal_pct) AS refusal_pct
    )
    FROM (FROM monthly_levels WHERE org_level = 'broker') AS own
    LEFT JOIN (FROM monthly_levels WHERE org_level = 'advisor') AS a
        ON a.ref_month = own.ref_month AND a.sector = own.sector AND a.advisor_id = own.advisor_id
    LEFT JOIN (FROM monthly_levels WHERE org_level = 'branch') AS b
        ON b.ref_month = own.ref_month AND b.sector = own.sector AND b.branch_id = own.branch_id
    LEFT JOIN (FROM monthly_levels WHERE org_level = 'territory') AS t
        ON t.ref_month = own.ref_month AND t.sector = own.sector AND t.territory_id = own.territory_id
),
days AS (
    SELECT ref_month, count_if(day <= as_of)::INTEGER AS days_elapsed, count(*)::INTEGER AS days_total
    FROM report_months JOIN business_calendar ON day BETWEEN ref_month AND last_day(ref_month)
    GROUP BY ALL
)
SELECT
    *,
    if(avg_ticket <= 0, 0, round(gap_cents / (divisor * (100 * avg_ticket)::HUGEINT)))::BIGINT
        AS proposals_needed,
    if(conversion_pct <= 0, 0, round(10000 * proposals_needed / (100 * conversion_pct)::HUGEINT))::BIGINT
        AS quotes_base,
    round(quotes_base * (100 * refusal_pct)::HUGEINT / 10000)::BIGINT AS quotes_uplift,
    quotes_base + quotes_uplift AS quotes_needed,
    (round(10000 * quotes_needed * days_elapsed / days_total) / 10000)::DECIMAL(18, 4) AS quotes_pace,
    (round(10000 * proposals_needed * days_elapsed / days_total) / 10000)::DECIMAL(18, 4)
        AS proposals_pace
FROM rated JOIN days USING (ref_month)
