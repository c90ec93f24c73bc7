SELECT DISTINCT * FROM broker_hierarchy
