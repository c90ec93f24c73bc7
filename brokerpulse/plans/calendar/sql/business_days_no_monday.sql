-- uses: period_context
SELECT as_of, tue_fri_elapsed, tue_fri_left FROM period_context
