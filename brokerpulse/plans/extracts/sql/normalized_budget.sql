SELECT * REPLACE (upper(rtrim(unit, ' ')) AS unit, upper(rtrim(sector, ' ')) AS sector)
FROM broker_budget
