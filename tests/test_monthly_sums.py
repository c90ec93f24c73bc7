"""Stored monthly sums match the fact tables, though nightly runs recompute only changed months."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from brokerpulse.defaults import AS_OF
from brokerpulse.jobs.monthly_sums import MONTHLY_SUMS, refresh_monthly_sums
from brokerpulse.plans.attainment.measures import (
    ALL_MEASURES,
    BUDGET,
    RENEWALS,
    by_period,
)
from brokerpulse.plans.attainment.run import AttainmentRun
from brokerpulse.sources.inputs import InputFolder
from tests.support import (
    collect_sorted,
    stopping_at,
    table,
    write_inputs,
    write_plans,
)

APRIL, MAY, JUNE, JULY = (date(2025, month, 1) for month in (4, 5, 6, 7))
FIRST_RUN_AT = datetime(2025, 6, 2, 8)
PERIOD_TABLES = (
    "premium_by_period",
    "quotes_by_period",
    "budget_by_period",
    "renewals_by_period",
)


@pytest.fixture
def nothing(spark, tmp_path):
    return dict(InputFolder(spark, write_inputs(tmp_path / "inputs")))


def make_renewals(spark, *rows):
    """Build the renewals input for one synthetic key from (month, count) pairs."""
    key = {"broker_id": 1, "line": "Automovel", "sector": "Moto"}
    records = [key | {"ref_month": month, "renewed": count} for month, count in rows]
    return {RENEWALS.name: table(spark, RENEWALS.name, records)}


def test_closed_months_reflect_late_deleted_and_restated_rows_after_failure(
    spark, nothing, output
):
    def refresh(as_of, *rows, restated=()):
        tables = nothing | make_renewals(spark, *rows)
        run = AttainmentRun.on(as_of)
        history = refresh_monthly_sums(spark, tables, output, run, restated=restated)
        return collect_sorted(history[RENEWALS.name], "ref_month", "renewed")

    assert refresh(JUNE, (APRIL, 1), (MAY, None), (JUNE, 1)) == [
        (APRIL, 1),
        (MAY, None),
        (JUNE, 1),
    ]
    # June was updated in place while still open, and May has a late-arriving row.
    corrected = [(APRIL, 1), (MAY, None), (MAY, 2), (JUNE, 3)]
    with stopping_at(MONTHLY_SUMS[RENEWALS.name].name, version=2):
        refresh(JULY, *corrected)
    assert refresh(JULY, *corrected) == [(APRIL, 1), (MAY, 2), (JUNE, 3)]
    restated = [date(2025, 4, 30)]
    assert refresh(JULY, (APRIL, 9), (JUNE, 3), restated=restated) == [
        (APRIL, 9),
        (JUNE, 3),
    ]


def test_compare_contents_detects_in_place_updates_and_skips_unchanged_months(
    spark, nothing, output, caplog
):
    def refresh(rows, compare_contents=True):
        """Run a refresh and return the recomputed closed months and all monthly sums."""
        tables = nothing | {RENEWALS.name: table(spark, RENEWALS.name, rows)}
        run = AttainmentRun.on(JULY)
        caplog.clear()
        with caplog.at_level("INFO", refresh_monthly_sums.__module__):
            history = refresh_monthly_sums(
                spark, tables, output, run, None, (), compare_contents
            )
        (log_line,) = [
            line for line in caplog.messages if f"{RENEWALS.name}: summing" in line
        ]
        recomputed = [
            month for month in (APRIL, MAY, JUNE) if f"{month:%Y-%m}" in log_line
        ]
        return recomputed, collect_sorted(
            history[RENEWALS.name], "ref_month", "broker_id", "renewed"
        )

    april, may, june = (
        {"ref_month": m, "broker_id": 1, "renewed": 1} for m in (APRIL, MAY, JUNE)
    )
    refresh([april, april, may, june])
    # Reassign two duplicate rows to another broker, and move a value into a previously null column.
    updated_april = april | {"broker_id": 2}
    updated_may = may | {"renewed": None, "offered": 1}
    expected = [(APRIL, 2, 2), (MAY, 1, None), (JUNE, 1, 1)]
    assert refresh([june, updated_may, updated_april, updated_april]) == (
        [APRIL, MAY],
        expected,
    )
    # April is recomputed twice without content comparison, so its old checksum must not be trusted.
    assert refresh([june, updated_may, april], compare_contents=False)[0] == [APRIL]
    assert refresh([june, updated_may, april, april], compare_contents=False)[0] == [
        APRIL
    ]
    assert refresh([june, updated_may, updated_april, updated_april]) == (
        [APRIL],
        expected,
    )


def test_broker_added_to_hierarchy_gets_budget_from_previously_aggregated_months(
    spark, nothing, output
):
    budget_row = {"broker_id": 1, "ref_month": MAY, "sector": "Moto", "budget": 5}
    rows = [budget_row | {"unit": unit} for unit in ("automovel ", "Vida")]
    tables = nothing | {BUDGET.name: table(spark, BUDGET.name, rows)}
    run = AttainmentRun.on(AS_OF)
    assert by_period(
        refresh_monthly_sums(spark, tables, output, run), run, BUDGET
    ).isEmpty()
    tables["broker_hierarchy"] = table(spark, "broker_hierarchy", [{"broker_id": 1}])
    history = refresh_monthly_sums(spark, tables, output, run)
    assert collect_sorted(by_period(history, run, BUDGET), "budget", "budget_ytd") == [
        (0, 5)
    ]


def test_sums_are_written_with_one_shuffle_and_no_sort(spark, nothing, output):
    tables = nothing | make_renewals(spark, (APRIL, 1), (MAY, 2), (MAY, 3), (JUNE, 4))
    with write_plans(spark) as plans:
        history = refresh_monthly_sums(spark, tables, output, AttainmentRun.on(JUNE))
    plan = plans[-1]
    assert plan.count("Exchange") == 1 and "Sort" not in plan
    stored_rows = collect_sorted(history[RENEWALS.name], "ref_month", "renewed")
    assert stored_rows == [(APRIL, 1), (MAY, 5), (JUNE, 4)]
