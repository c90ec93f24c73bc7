WITH months AS (
    SELECT DISTINCT
        ref_month,
        branch_id,
        make_date(year(ref_month), 1, 1) AS january,
        (ref_month - INTERVAL 1 YEAR)::DATE AS year_ago,
        (ref_month - INTERVAL 1 MONTH)::DATE AS previous,
        if(ref_month = january, previous, (ref_month - INTERVAL 13 MONTH)::DATE) AS previous_ly
    FROM premium_monthly
),
periods AS (
    SELECT ref_month, branch_id, unnest([
        {period_name: 'cur', first_month: ref_month, last_month: ref_month},
        ('cur_ly', year_ago, year_ago),
        ('prev', previous, previous),
        ('prev_ly', previous_ly, previous_ly),
        ('ytd', january, greatest(previous, january)),
        ('ytd_ly', (january - INTERVAL 1 YEAR)::DATE, previous_ly)
    ], recursive := true)
    FROM months
)
SELECT p.*, coalesce(sum(premium_total), 0)::DECIMAL(18, 2) AS premium_total
FROM periods AS p
LEFT JOIN premium_monthly AS fact
    ON fact.branch_id IS NOT DISTINCT FROM p.branch_id
    AND fact.ref_month BETWEEN first_month AND last_month
GROUP BY ALL
