"""Ad hoc extracts used by the sales team to verify figures and prepare for visits.

Each takes only a few DataFrame calls, so it reads its own inputs instead of using a separate plan.
"""
