-- uses: report_months
SELECT ref_month, unnest([
    {period: 'cur', first_month: ref_month, last_month: ref_month},
    ('cur_ly', year_ago, year_ago),
    ('prev', previous, previous),
    ('prev_ly', previous_ly, previous_ly),
    ('ytd', DATE '2025-01-01', greatest(previous, DATE '2025-01-01')),
    ('ytd_ly', DATE '2024-01-01', previous_ly)
], recursive := true)
FROM (
    SELECT
        ref_month,
        (ref_month - INTERVAL 1 YEAR)::DATE AS year_ago,
        (ref_month - INTERVAL 1 MONTH)::DATE AS previous,
        if(month(ref_month) = 1, previous, (ref_month - INTERVAL 13 MONTH)::DATE) AS previous_ly
    FROM report_months
)
