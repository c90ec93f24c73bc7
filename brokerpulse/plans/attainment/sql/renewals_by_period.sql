-- uses: monthly_renewal_periods
SELECT * EXCLUDE (ref_month) FROM monthly_renewal_periods WHERE ref_month = DATE '2025-06-01'
