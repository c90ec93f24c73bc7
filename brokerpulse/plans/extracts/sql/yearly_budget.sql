-- uses: normalized_budget
SELECT
    broker_id, year(ref_month)::INTEGER AS year, unit,
    coalesce(sum(budget), 0)::DECIMAL(18, 2) AS budget
FROM normalized_budget
GROUP BY ALL
