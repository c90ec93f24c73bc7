SELECT
    ref_month,
    if(org_level = 'broker', broker_id, NULL) AS broker_id,
    if(org_level IN ('broker', 'advisor'), advisor_id, NULL) AS advisor_id,
    if(org_level IN ('broker', 'branch'), branch_id, NULL) AS branch_id,
    if(org_level IN ('broker', 'territory'), territory_id, NULL) AS territory_id,
    org_level,
    coalesce(sum(premium_total), 0)::DECIMAL(18, 2) AS premium_total,
    coalesce(sum(policies_total), 0)::BIGINT AS policies_total
FROM (SELECT *, unnest(['broker', 'advisor', 'branch', 'territory']) AS org_level FROM premium_monthly)
GROUP BY ALL
