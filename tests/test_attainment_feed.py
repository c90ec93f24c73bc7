"""Tests that applying the change feed keeps a replica in sync with the mart. Data is synthetic."""

from datetime import date
from decimal import Decimal
from brokerpulse.jobs.attainment import ATTAINMENT, load_attainment
from brokerpulse.jobs.attainment_feed import update_attainment
from brokerpulse.plans.attainment.changes import MEASURE_COLUMNS, ROW_KEY, diff_measures
from brokerpulse.plans.attainment.mart import MART_COLUMNS
from brokerpulse.sources.inputs import InputFolder
from brokerpulse.sources.schemas import to_ddl
from tests.support import make_df, collect_sorted, write_inputs

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def collect_metrics(mart_df):
    return {
        (*[row[name] for name in ROW_KEY], measure): row[measure]
        for row in mart_df.collect()
        for measure in MEASURE_COLUMNS
        if row[measure] is not None
    }


def test_diff_matches_keys_exactly_and_distinguishes_null_from_zero(spark):
    before = [
        {"broker_id": None, "budget": 1, "renewed": 0, "quotes_net": 4, "as_of": MAY},
        {"broker_id": 2, "broker_name": "Ana", "quotes_pace": 0.0001},
    ]
    after = [
        {
            "broker_id": None,
            "budget": 1,
            "offered": 0,
            "quotes_net": 5,
            "quotes_uplift": 1,
        },
        {"broker_id": 2, "broker_name": "Ana ", "quotes_total": 2**63 - 1},
    ]
    changes_df = diff_measures(
        *(make_df(spark, to_ddl(MART_COLUMNS), rows) for rows in (before, after))
    )
    assert collect_sorted(
        changes_df, "broker_name", "measure", "change_type", "old_value", "new_value"
    ) == [
        (None, "offered", "update", None, 0),
        (None, "quotes_net", "update", 4, 5),
        (None, "renewed", "update", 0, None),
        ("Ana", "quotes_pace", "delete", Decimal("0.0001"), None),
        ("Ana ", "quotes_total", "insert", None, 2**63 - 1),
    ]


def test_change_feed_captures_key_changes_new_months_and_loads_by_other_jobs(
    spark, tmp_path, output
):
    def make_inputs(advisor_id):
        key = {"broker_id": 1, "line": "Automovel", "sector": "Moto", "territory_id": 1}
        premium_rows = [
            key | {"ref_month": MAY, "advisor_id": advisor_id, "premium_total": 10}
        ]
        return InputFolder(
            spark, write_inputs(tmp_path / advisor_id, premium_monthly=premium_rows)
        )

    initial_mart = update_attainment(spark, make_inputs("01"), output, MAY).sibling(
        ATTAINMENT
    )
    replica = collect_metrics(initial_mart.read())
    load_attainment(spark, make_inputs("02"), output, MAY)
    feed = update_attainment(spark, make_inputs("03"), output, JUNE)
    for change in feed.read().collect():
        measure_key = (*[change[name] for name in ROW_KEY], change.measure)
        assert replica.pop(measure_key, None) == change.old_value
        if change.new_value is not None:
            replica[measure_key] = change.new_value
    assert replica == collect_metrics(feed.sibling(ATTAINMENT).read())
    assert {measure_key[0] for measure_key in replica} == {MAY, JUNE}
