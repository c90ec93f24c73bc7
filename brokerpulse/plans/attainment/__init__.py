"""Motor budget attainment: each broker's progress and remaining targets to meet budget.

``measures`` aggregates the facts over the comparison periods, ``grid`` builds a row for every key,
``targets`` derives targets from the budget gap, and ``mart`` joins the results. Every stage
includes ``ref_month`` in its keys, so one plan computes any number of months in a single pass over
the facts.
"""
