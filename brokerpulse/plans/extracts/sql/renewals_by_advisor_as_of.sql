-- uses: monthly_positions
SELECT r.ref_month, advisor_id, coalesce(sum(COLUMNS(['expected', 'renewed'])), 0)::BIGINT
FROM renewal_monthly AS r
ASOF LEFT JOIN monthly_positions AS p ON r.broker_id = p.broker_id AND r.ref_month >= p.ref_month
GROUP BY ALL
