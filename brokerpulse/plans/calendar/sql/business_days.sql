-- uses: period_context
SELECT as_of, business_days_elapsed, business_days_left, business_days_total FROM period_context
