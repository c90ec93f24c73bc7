"""Loads for different dates reuse the same day-independent mart basis. Test data is synthetic."""

from datetime import date

import pytest

from brokerpulse.jobs.queries import catalog_outputs
from brokerpulse.plans.attainment.mart import (
    attainment_mart,
    build_mart_basis,
    build_mart_from_basis,
)
from brokerpulse.plans.attainment.run import AttainmentRun
from brokerpulse.sources.inputs import InputFolder
from tests.support import collect_sorted, write_inputs, written_frames

DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def inputs(folder, *months):
    key = {"broker_id": 1, "sector": "Individuais"}
    premium_row = key | {"line": "Automovel", "territory_id": 1, "new_policies": 1}
    premium_row |= {"new_policy_premium": 10}
    budget_row = key | {"unit": "Automovel", "budget": 500}
    return write_inputs(
        folder,
        broker_hierarchy=[{"broker_id": 1}],
        premium_monthly=[
            premium_row | {"ref_month": day, "premium_total": day.month}
            for day in months
        ],
        broker_budget=[budget_row | {"ref_month": day} for day in months],
    )


def test_basis_is_reusable_within_its_months_and_rejects_other_periods(spark, tmp_path):
    tables = InputFolder(spark, inputs(tmp_path, DECEMBER, JANUARY))
    basis = build_mart_basis(tables, AttainmentRun((DECEMBER, date(2025, 1, 31))))
    run = AttainmentRun.on(date(2025, 1, 10))
    mart_rows = build_mart_from_basis(basis, run).collect()
    assert mart_rows == attainment_mart(tables, run).collect()
    assert [0 < row.proposals_pace < row.proposals_needed for row in mart_rows] == [
        True
    ]
    for other_run in (
        AttainmentRun.on(MAY),
        AttainmentRun((JANUARY,), aligned_january=True),
    ):
        with pytest.raises(ValueError, match="made for other"):
            build_mart_from_basis(basis, other_run)


def test_three_dashboard_loads_aggregate_history_once(spark, tmp_path):
    folder = inputs(tmp_path / "inputs", MAY, JUNE)
    spark.sql(f"CREATE DATABASE reloaded LOCATION '{tmp_path}/database'")
    with written_frames() as written_dfs:
        dashboard_df = catalog_outputs(spark, folder, database="reloaded")
    assert sum("_quote_daily_ytd" in df.columns for df in written_dfs) == 1
    assert sum("quotes_net_ytd" in df.columns for df in written_dfs) == 3
    assert collect_sorted(
        dashboard_df, "ref_month", "as_of", "motor_rows", "motor_premium"
    ) == [
        (MAY, date(2025, 5, 31), 1, 5),
        (JUNE, date(2025, 6, 17), 1, 6),
    ]
