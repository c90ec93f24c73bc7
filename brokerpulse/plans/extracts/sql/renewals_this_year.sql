-- uses: folded_renewals
FROM folded_renewals WHERE ref_month BETWEEN DATE '2025-01-01' AND DATE '2025-06-01'
