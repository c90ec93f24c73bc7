SELECT broker_id, ref_month, 'AUTOMOVEL' AS line, upper(rtrim(sector, ' ')) AS sector, budget
FROM broker_budget
WHERE upper(rtrim(unit, ' ')) = 'AUTOMOVEL'
