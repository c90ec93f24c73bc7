-- uses: stream_quote_totals
SELECT * EXCLUDE (row_count) FROM stream_quote_totals
