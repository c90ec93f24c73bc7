SELECT * REPLACE (upper(rtrim(line, ' ')) AS line, upper(rtrim(sector, ' ')) AS sector)
FROM quote_daily
WHERE loaded_at < TIMESTAMP '2025-06-02 08:00:00'
