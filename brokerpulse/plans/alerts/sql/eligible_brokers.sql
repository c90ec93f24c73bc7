SELECT DISTINCT broker_id, root_id, advisor_id, upper(rtrim(rating, ' ')) AS rating
FROM broker_hierarchy
WHERE upper(rtrim(rating, ' ')) IN ('A', 'AB', 'B', 'C+')
    AND advisor_id IN (SELECT tax_id FROM staff_users WHERE active = 1)
