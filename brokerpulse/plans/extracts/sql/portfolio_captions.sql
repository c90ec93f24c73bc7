SELECT
    broker_id,
    ref_month,
    strftime(ref_month, '%m') AS month_digits,
    upper(string_split(advisor_name, ' ')[1]) AS advisor_first_name,
    concat_ws(' / ', territory_name, branch_name) AS place,
    if(length(rtrim(root_name, ' ')) > 20, left(root_name, 17) || '...', root_name)
        || chr(10)
        || ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez']
            [month(ref_month)]
        || format(': {:,.2f}%', coalesce(
            round(10000 * (100 * premium)::HUGEINT / nullif(100 * budget, 0)::HUGEINT)::HUGEINT / 100, 0
        )) AS caption
FROM portfolio_broker
