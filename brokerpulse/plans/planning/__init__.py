"""Proposals for allocating budgets and rebalancing advisor workloads."""
