WITH RECURSIVE memberships AS (
    SELECT broker_id, root_id FROM hierarchy_history
    UNION
    SELECT broker_id, root_id FROM broker_hierarchy
),
reached (broker_id, other_id) AS (
    SELECT broker_id, broker_id FROM memberships
    UNION
    SELECT reached.broker_id, onward.broker_id
    FROM reached
    JOIN memberships AS via ON via.broker_id = reached.other_id
    JOIN memberships AS onward ON onward.root_id = via.root_id
)
SELECT
    reached.broker_id,
    min(other_id) AS family_id,
    count(DISTINCT other_id) AS family_size,
    count(DISTINCT root_id) AS root_count
FROM reached JOIN memberships ON memberships.broker_id = other_id
GROUP BY ALL
