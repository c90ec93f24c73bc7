SELECT DISTINCT advisor_id, root_id FROM quote_daily
