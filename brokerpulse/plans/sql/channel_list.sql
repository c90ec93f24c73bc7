SELECT code AS agreement_id, COLUMNS('^channel') FROM code_lists WHERE list_name = 'channel'
