WITH nodes AS (
    SELECT
        ref_month,
        channel_depth,
        [channel1_id, channel2_id, channel3_id, channel4_id][:channel_depth] AS path,
        coalesce(sum(premium_total), 0)::DECIMAL(18, 2) AS premium_total,
        coalesce(sum(policies_total), 0)::BIGINT AS policies_total,
        count(DISTINCT broker_id) AS brokers
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS channel_depth FROM premium_monthly)
    GROUP BY ALL
)
SELECT
    n.ref_month, n.channel_depth,
    n.path[1] AS channel1_id, n.path[2] AS channel2_id,
    n.path[3] AS channel3_id, n.path[4] AS channel4_id,
    n.premium_total, n.policies_total, n.brokers,
    n.premium_total::DOUBLE / nullif(parent.premium_total, 0)::DOUBLE AS parent_share
FROM nodes AS n
LEFT JOIN nodes AS parent
    ON parent.ref_month = n.ref_month
    AND parent.channel_depth = n.channel_depth - 1
    AND parent.path IS NOT DISTINCT FROM n.path[:n.channel_depth - 1]
