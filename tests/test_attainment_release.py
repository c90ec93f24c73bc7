"""Tests that a month is released only if it reconciles with its sources. Data is synthetic."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr
from brokerpulse.defaults import AS_OF
from brokerpulse.jobs import attainment_release
from brokerpulse.jobs.attainment import ATTAINMENT
from brokerpulse.jobs.attainment_release import ReconciliationError, release_attainment
from brokerpulse.sources.inputs import InputFolder
from tests.support import collect_sorted, stopping_at, write_inputs

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def key(broker_id, month=JUNE, sector="Moto", **extra_fields):
    return {
        "broker_id": broker_id,
        "ref_month": month,
        "sector": sector,
        **extra_fields,
    }


@pytest.fixture(scope="module")
def released(spark, tmp_path_factory):
    """Run a successful release and return its arguments and reconciliation report table."""
    base_dir = tmp_path_factory.mktemp("release")
    motor_line = {"line": "automovel "}
    motor_unit = {"unit": "Automovel"}
    input_dir = write_inputs(
        base_dir / "inputs",
        broker_hierarchy=[{"broker_id": 1}, {"broker_id": 1}],
        premium_monthly=[
            *[key(1, premium_total=100, **motor_line)] * 2,
            *(key(None, month, premium_total=7, **motor_line) for month in (MAY, JUNE)),
        ],
        broker_budget=[
            key(1, MAY, budget=1, **motor_unit),
            key(1, MAY, budget=999, unit="Vida"),
            key(2, MAY, None, budget=20, **motor_unit),
            *[key(2, MAY, budget=150, **motor_unit)] * 2,
            key(1, MAY, "Frota", budget=-4000, **motor_unit),
        ],
    )
    release_args = (
        spark,
        InputFolder(spark, input_dir),
        str(base_dir / "output"),
        AS_OF,
    )
    return release_args, release_attainment(*release_args)


def test_excluded_amounts_are_attributed_to_first_matching_reason(released):
    _, report_table = released
    total_columns = [
        name for name in report_table.read().columns if name.endswith("_total")
    ]
    report = {
        measure: totals
        for measure, *totals in collect_sorted(
            report_table.read(), "measure", *total_columns
        )
    }
    assert len(report) == 177
    assert report["budget_ytd"] == [-3679, 20, 300, -4000, 1]
    assert report["premium_total"] == [207, 0, 0, 0, 207]
    assert (
        report["premium_total_prev"] == report["premium_total_ytd"] == [7, 7, 0, 0, 0]
    )
    assert report["renewed"] == [0] * 5


def test_one_cent_mismatch_or_interruption_blocks_release_and_leaves_no_files(
    spark, released, scratch
):
    release_args, report_table = released
    original_df = report_table.sibling(ATTAINMENT).read()
    unbalanced_df = original_df.withColumn(
        "budget_ytd", expr("if(budget_ytd = 1, 1.01, budget_ytd)")
    )
    with patch.object(
        attainment_release, "attainment_mart", return_value=unbalanced_df
    ):
        with stopping_at(report_table.spec.name, version=2):
            release_attainment(*release_args)
        with pytest.raises(ReconciliationError, match="balance: budget_ytd$"):
            release_attainment(*release_args)
    mart_table = report_table.sibling(ATTAINMENT)
    report_df = report_table.sibling(report_table.spec).read()
    assert mart_table.read().inputFiles() == original_df.inputFiles()
    assert collect_sorted(report_df.filter("NOT balanced"), "measure") == [
        ("budget_ytd",)
    ]
    assert mart_table.superseded_folders() == []
    assert scratch.sizes and not scratch.held()


def test_aligned_january_reconciles_when_lookback_exceeds_grid(spark, tiny, output):
    report_table = release_attainment(
        spark, InputFolder(spark, tiny), output, date(2025, 1, 9), True
    )
    assert collect_sorted(report_table.read().groupBy("balanced").count()) == [
        (True, 177)
    ]
    assert report_table.sibling(ATTAINMENT).partitions_from(date.min) == [
        date(2025, 1, 1)
    ]
