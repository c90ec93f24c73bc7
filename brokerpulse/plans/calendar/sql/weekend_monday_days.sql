-- uses: period_context
SELECT as_of, sat_mon_elapsed, sat_mon_left FROM period_context
