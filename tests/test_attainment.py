"""Worked examples and invariants for the attainment mart. All broker data is synthetic."""

import re
from datetime import date
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest

from brokerpulse.operators.joins import union_all
from brokerpulse.plans.attainment import queries
from brokerpulse.plans.attainment.grid import build_attainment_base
from brokerpulse.plans.attainment.mart import MART_COLUMNS
from brokerpulse.plans.attainment.measures import (
    PAST_PREMIUM,
    by_period,
    compute_key_sums,
)
from brokerpulse.plans.attainment.run import AttainmentRun
from brokerpulse.plans.attainment.targets import NEEDS, PACES, RATES
from brokerpulse.sources.inputs import InputFolder
from tests.support import (
    plan_of,
    collect_sorted,
    settings,
    fetch_sql_rows,
    write_inputs,
    written_frames,
)

# 15 of the month's 21 business days have elapsed (the 22nd is a holiday).
AS_OF = date(2000, 6, 21)
MAY, JUNE = date(2000, 5, 1), date(2000, 6, 1)


def key(broker_id, month=JUNE, sector="Individuais", **extra_fields):
    dimensions = {"line": "Automovel ", "sector": sector}
    return {"broker_id": broker_id, "ref_month": month, **dimensions, **extra_fields}


def budget(broker_id, amount, month=JUNE):
    dimensions = {"unit": "automovel", "sector": "INDIVIDUAIS"}
    return {"broker_id": broker_id, "ref_month": month, "budget": amount, **dimensions}


def make_snapshot_row(broker_id, month, **attributes):
    return {"broker_id": broker_id, "ref_month": month, **attributes}


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    """Return the mart rows grouped by broker ID. Each broker covers one test scenario."""
    premium_measures = {
        "premium_total": 40000,
        "new_policy_premium": 20000,
        "new_policies": 10,
    }
    quote_measures = {
        "quotes_net": 100,
        "proposals_total": 25,
        "quotes_refused": 50,
        "proposals_issued": 5,
    }
    renewal_measures = {"expected": 25, "renewed": 10, "renewed_premium": 15000}
    input_dir = write_inputs(
        tmp_path_factory.mktemp("attainment"),
        premium_monthly=[
            key(1, advisor_id="01", territory_id=1, **premium_measures),
            key(2, advisor_id="02", territory_id=2, **premium_measures),
            key(3, advisor_id="03", territory_id=1, **premium_measures),
            key(5, sector="Frota", advisor_id="b", territory_id=3, premium_total=10),
            key(5, sector="FROTA", advisor_id="a", territory_id=3, premium_total=20),
            key(5, sector="frota", advisor_id="a", territory_id=3, premium_total=20),
            *(key(broker_id, sector="Frota", branch_id=99) for broker_id in (6, 7, 8)),
            key(None, sector="Frota", territory_id=3, premium_total=5),
        ],
        quote_daily=[
            *(key(broker_id, **quote_measures) for broker_id in (1, 2, 3)),
            key(5, sector="Frota", quotes_total=7),
            key(5, MAY, sector="Frota"),
            key(None, sector="Frota", quotes_total=9),
        ],
        renewal_monthly=[key(broker_id, **renewal_measures) for broker_id in (1, 2, 3)],
        broker_budget=[
            *(budget(1, 100000), budget(2, 100000), budget(3, 50000), budget(4, 8000)),
            *(budget(10, 500), budget(11, 500, MAY)),
        ],
        broker_hierarchy=[
            *({"broker_id": broker_id} for broker_id in (1, 1, 2, 3, 9)),
            {"broker_id": 4, "advisor_id": "01", "territory_id": 1},
        ],
        hierarchy_history=[
            make_snapshot_row(6, date(2000, 2, 1), branch_id=61, territory_id=6),
            make_snapshot_row(6, MAY, branch_id=62, territory_id=6),
            make_snapshot_row(6, date(2000, 9, 1), branch_id=63, territory_id=6),
            make_snapshot_row(7, date(1999, 6, 1), branch_id=71, territory_id=7),
            make_snapshot_row(7, date(2000, 9, 1), branch_id=72, territory_id=7),
        ],
        code_lists=[
            {"code": 1, "list_name": "holiday", "holiday_date": date(2000, 6, 22)},
            *(
                {"code": pct, "list_name": "renewal_target", "renewal_pct": pct}
                | {"territory_id": 1, "year_month": 200006}
                for pct in (70, 80)
            ),
        ],
    )
    rows_by_broker = {}
    mart_df = queries.attainment_mart(spark, input_dir, AS_OF).orderBy(
        "sector", "advisor_id"
    )
    for row in mart_df.collect():
        rows_by_broker.setdefault(row.broker_id, []).append(row)
    return rows_by_broker


@pytest.mark.parametrize(
    ("broker", "needs", "paces"),
    [
        pytest.param(
            1, [23, 92, 9, 101], ["72.1429", "16.4286"], id="half a proposal rounds up"
        ),
        pytest.param(
            2, [38, 152, 15, 167], ["119.2857", "27.1429"], id="no renewal target"
        ),
        pytest.param(3, [-3, -12, -1, -13], ["-9.2857", "-2.1429"], id="past budget"),
    ],
)
def test_targets_are_derived_from_budget_gap(mart, broker, needs, paces):
    (row,) = mart[broker]
    assert [row[name] for name in RATES] == [2000, 25, 10]
    assert [row[name] for name in NEEDS] == needs
    assert [row[name] for name in PACES] == [Decimal(pace) for pace in paces]


def test_broker_without_sales_falls_back_to_advisor_rates(mart):
    placeholder_row, budget_row = mart[4]
    assert (
        budget_row.premium_total,
        budget_row.avg_ticket,
        budget_row.proposals_needed,
    ) == (0, 2000, 4)
    assert (placeholder_row.sector, placeholder_row.avg_ticket) == ("INDETERMINADO", 0)


def test_key_with_two_advisors_does_not_double_count_quotes(mart):
    actual = [(row.advisor_id, row.premium_total, row.quotes_total) for row in mart[5]]
    assert actual == [("a", 40, 7), ("b", 10, 0)]


def test_empty_period_is_zero_and_all_null_period_is_null(mart):
    assert (mart[5][0].quotes_total_cur_ly, mart[5][0].quotes_total_prev) == (0, None)


def test_hierarchy_repair_prefers_current_year_then_any_snapshot_then_null(mart):
    assert [mart[broker_id][0].branch_id for broker_id in (6, 7, 8)] == [62, 72, None]


def test_null_broker_keeps_premium_without_joining_or_suppressing_placeholders(mart):
    assert [(row.premium_total, row.quotes_total) for row in mart[None]] == [(5, 0)]
    assert [(row.line, row.sector) for row in mart[9]] == [
        ("AUTOMOVEL", "INDETERMINADO")
    ]


def test_budget_row_requires_current_month_and_amount_requires_current_broker(mart):
    assert mart[10][0].budget == 0
    assert 11 not in mart


def test_mart_matches_declared_schema_and_preserves_premium_total(spark, rough):
    mart_df = queries.attainment_mart(spark, rough)
    assert len(MART_COLUMNS) == 209
    assert dict(mart_df.dtypes) == MART_COLUMNS
    source_sql = (
        "SELECT sum(premium_total) FROM premium_monthly WHERE ref_month = '2025-06-01'"
    )
    assert [tuple(mart_df.groupBy().sum("premium_total").first())] == fetch_sql_rows(
        rough, source_sql
    )


def test_scans_prune_partitions_and_columns(spark, small, tmp_path):
    renewals = pq.read_table(f"{small}/renewal_monthly.parquet")
    pq.write_to_dataset(renewals, tmp_path / "renewal_monthly.parquet", ["ref_month"])
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        renewals_plan = plan_of(queries.renewals_by_period(spark, str(tmp_path)))
        with written_frames() as written_dfs:
            missing_keys_df = queries.missing_keys(spark, small)
        key_scan_plans = "".join(map(plan_of, [*written_dfs, missing_keys_df]))
    assert re.search(
        r"PartitionFilters: \[ref_month#\d+ IN \(2025-05-01,2025-06-01\)", renewals_plan
    )
    assert "decimal" not in key_scan_plans


def repaired_grid(tables, run):
    return build_attainment_base(compute_key_sums(tables, run, []), tables, run)


@pytest.mark.parametrize(
    "stage",
    [repaired_grid, partial(by_period, layout=PAST_PREMIUM)],
    ids=["grid", "periods"],
)
def test_multi_month_run_matches_single_month_runs(spark, rough, stage):
    tables = InputFolder(spark, rough)
    as_of_dates = (date(2025, 1, 10), date(2024, 11, 30))
    expected_df = union_all(
        *[stage(tables, AttainmentRun.on(as_of)) for as_of in as_of_dates]
    )
    assert collect_sorted(stage(tables, AttainmentRun(as_of_dates))) == collect_sorted(
        expected_df
    )


def test_run_rejects_two_dates_in_same_month():
    with pytest.raises(ValueError, match="month of its own"):
        AttainmentRun((date(2025, 6, 1), date(2025, 6, 17)))
