-- uses: inactive_root_summary
SELECT
    advisor_id,
    count(*)::INTEGER AS root_count,
    coalesce(
        'Destacamos 5 corretores: ' || chr(10) || '\\n' || string_agg(line, chr(10) ORDER BY place),
        ''
    ) AS digest
FROM (
    SELECT
        advisor_id,
        row_number() OVER (PARTITION BY advisor_id ORDER BY daily_avg, root_id NULLS FIRST) AS place,
        ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez']
            AS month_names,
        if(length(rtrim(broker_name, ' ')) > 20, left(broker_name, 17) || '...', broker_name)
            || ' | Pico de Cotações: ' || coalesce(month_names[month(peak_month)], 'Não informado')
            || ' - ' || peak_quotes
            || ' | Qtd de Cotações mês anterior: mai - ' || prev_quotes || '\\n' AS line
    FROM inactive_root_summary
)
WHERE advisor_id IS NOT NULL AND place <= 5
GROUP BY advisor_id
