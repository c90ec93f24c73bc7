"""Compare period sums with a pure-Python reference for single and multiple report months."""

import random
from datetime import date
from decimal import Decimal

import pytest

from brokerpulse.functions.months import month_range
from brokerpulse.functions.numbers import COUNT, MONEY
from brokerpulse.operators.periods import (
    PERIODS,
    PeriodMeasures,
    comparison_spans,
    sum_by_period,
)
from tests.support import make_df, sort_rows, collect_plan_nodes, collect_sorted

SCHEMA = f"ref_month date, key int, amount {MONEY}, items {COUNT}"
SALES = PeriodMeasures(
    "sales", dict.fromkeys(PERIODS, {"amount": MONEY, "items": COUNT})
)
RETURNS = PeriodMeasures("returns", {"ytd": {"items": COUNT}, "cur_ly": {}})
VISITS = PeriodMeasures("visits", {"ytd_ly": {}})
LAYOUTS = (SALES, RETURNS, VISITS)

JUNE = [date(2025, 6, 1)]
TWO_YEARS = list(month_range(date(2024, 1, 1), date(2025, 12, 1)))


def generate_fact_rows(seed):
    """Generate skewed fact rows: key 0 appears in most months, other keys in only a few."""
    rng = random.Random(seed)
    months = list(month_range(date(2022, 11, 1), date(2026, 1, 1)))
    amounts = [None, Decimal("0.00"), Decimal("-1.25"), Decimal("7.10")]
    keys = [None, *range(12)]
    pick = rng.choice
    return [
        (pick(months), pick(keys + [0] * 12), pick(amounts), pick([None, 0, 3]))
        for _ in range(120)
    ]


def compute_period_sums(spark, months):
    spans = [span for month in months for span in comparison_spans(month).values()]
    facts = [
        (layout, make_df(spark, SCHEMA, generate_fact_rows(layout.name)))
        for layout in LAYOUTS
    ]
    return sum_by_period(facts, ["key"], spans)


def reference_period_sums(month, key, facts):
    flags, values = [], []
    for layout in LAYOUTS:
        for period, measures in layout.by_period.items():
            span = comparison_spans(month)[period]
            matching_rows = [row for row in facts[layout.name] if row[1] == key]
            matching_rows = [
                row for row in matching_rows if span.first <= row[0] <= span.last
            ]
            flags.append(bool(matching_rows))
            for col_index in [{"amount": 2, "items": 3}[name] for name in measures]:
                non_null = [
                    row[col_index]
                    for row in matching_rows
                    if row[col_index] is not None
                ]
                values.append(None if matching_rows and not non_null else sum(non_null))
    return [(month, key, *flags, *values)] if any(flags) else []


@pytest.mark.parametrize("months", [JUNE, TWO_YEARS], ids=["one month", "two years"])
def test_sums_and_presence_flags_match_reference(spark, months):
    sums_df = compute_period_sums(spark, months)
    flags = [
        layout.has_rows(period) for layout in LAYOUTS for period in layout.by_period
    ]
    values = [value for layout in LAYOUTS for value in layout.values(sums_df)]
    actual_df = sums_df.selectExpr("ref_month", "key", *flags, *values)
    facts = {layout.name: generate_fact_rows(layout.name) for layout in LAYOUTS}
    keys = [None, *range(12)]
    expected = [
        row
        for month in months
        for key in keys
        for row in reference_period_sums(month, key, facts)
    ]
    assert collect_sorted(
        actual_df.toDF(*map(str, range(len(actual_df.columns))))
    ) == sort_rows(expected)


def test_report_months_are_exploded_only_after_final_aggregation(spark):
    node_names = [
        node.nodeName()
        for node in collect_plan_nodes(compute_period_sums(spark, TWO_YEARS))
    ]
    assert node_names.count("Generate") == 1
    downstream_names = " ".join(node_names[: node_names.index("Generate")])
    assert "Aggregate" not in downstream_names and "Exchange" not in downstream_names


def test_full_key_history_is_not_copied_per_report_month(spark):
    nodes = collect_plan_nodes(compute_period_sums(spark, TWO_YEARS))
    (generate_node,) = [node for node in nodes if node.nodeName() == "Generate"]
    assert "map<" not in generate_node.schema().catalogString()
