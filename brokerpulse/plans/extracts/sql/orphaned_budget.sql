-- uses: yearly_budget
FROM yearly_budget WHERE NOT EXISTS (FROM broker_hierarchy WHERE broker_id = yearly_budget.broker_id)
