SELECT
    territory_id,
    try_strptime(year_month::VARCHAR, '%Y%m')::DATE AS ref_month,
    max(renewal_pct) AS renewal_pct
FROM code_lists
WHERE list_name = 'renewal_target'
GROUP BY ALL
