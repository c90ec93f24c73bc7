SELECT * REPLACE (upper(rtrim(line, ' ')) AS line, upper(rtrim(sector, ' ')) AS sector)
FROM premium_monthly
