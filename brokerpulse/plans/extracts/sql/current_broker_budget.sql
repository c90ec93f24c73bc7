-- uses: yearly_budget
FROM yearly_budget WHERE broker_id IN (SELECT broker_id FROM broker_hierarchy)
