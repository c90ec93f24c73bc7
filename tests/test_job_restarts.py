"""Tests that jobs are idempotent: a restart or rerun produces the same output as one clean run."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from brokerpulse.catalog import load_sql
from brokerpulse.defaults import RUN_TIME
from brokerpulse.functions.months import month_start, yesterday
from brokerpulse.jobs import nightly, proposals
from brokerpulse.jobs.portfolio import load_scorecard
from brokerpulse.jobs.restatements import restate_quote_totals
from brokerpulse.plans.proposals.lifecycle import apply_snapshot
from brokerpulse.sources.inputs import InputFolder, SchemaMismatchError
from brokerpulse.sources.views import DATABASE_SETTING, create_scratch_database
from tests.support import (
    assert_matches_sql,
    collect_sorted,
    settings,
    stopping_at,
    table,
    write_inputs,
)


@pytest.fixture
def tables(spark, tiny):
    return InputFolder(spark, tiny)


def test_restarted_nightly_run_refreshes_all_table_views(spark, tiny, output):
    database = create_scratch_database(spark, "night")
    nightly.run_nightly_jobs(spark, tiny, output, RUN_TIME, ["portfolio"])
    with settings(spark, {DATABASE_SETTING: database}):
        assert (
            nightly.run_nightly_jobs(spark, tiny, output, RUN_TIME, ["portfolio"]) == []
        )
    scorecard_df = spark.table(f"{database}.portfolio_root")
    assert_matches_sql(scorecard_df, load_sql("portfolio_scorecard"), tiny)
    assert spark.table(f"{database}.publication_variable").isEmpty()


def test_nightly_run_with_schema_mismatch_writes_nothing(spark, tmp_path, output):
    input_dir = write_inputs(tmp_path / "inputs")
    rules_path = f"{input_dir}/alert_rules.parquet"
    pq.write_table(pq.read_table(rules_path).drop_columns("images"), rules_path)
    with pytest.raises(SchemaMismatchError, match="alert_rules.images"):
        nightly.run_nightly_jobs(spark, input_dir, output, RUN_TIME)
    assert not Path(output).exists()


def test_nightly_run_with_empty_inputs_creates_empty_tables(spark, tmp_path, output):
    nightly.run_nightly_jobs(spark, write_inputs(tmp_path / "inputs"), output, RUN_TIME)
    assert (
        collect_sorted(nightly.compute_control_totals(spark, output), "row_count")
        == [(0,)] * 5
    )


def test_scorecard_defaults_to_yesterday_and_audits_deleted_rows(spark, output):
    month = month_start(yesterday())
    inputs = {
        "portfolio_broker": table(spark, "portfolio_broker", [{"ref_month": month}])
    }
    load_scorecard(spark, inputs, output)
    stored_table = load_scorecard(spark, inputs, output)
    assert collect_sorted(stored_table.read(), "ref_month", "as_of") == [
        (month, yesterday())
    ]
    assert collect_sorted(stored_table.audit()) == [(1, month, 0, 1), (2, month, 1, 1)]


def test_snapshot_upsert_is_idempotent(spark, tables, tiny, output):
    with stopping_at("proposal_state", version=5):
        proposals.upsert_snapshots(spark, tables, output)
    version = proposals.upsert_snapshots(spark, tables, output).version
    state_table = proposals.upsert_snapshots(spark, tables, output)
    assert state_table.version == version
    assert_matches_sql(state_table.read(), load_sql("proposal_state_upsert"), tiny)
    reapplied_df = apply_snapshot(
        state_table.read(), tables["proposal_fact"].filter("snapshot_key = 20250331")
    )
    assert collect_sorted(
        reapplied_df.filter("proposal_no IS NOT NULL")
    ) == collect_sorted(state_table.read())


def test_replace_documents_is_atomic_and_idempotent(spark, tables, tiny, output):
    documents_df = tables["proposal_fact"]
    batch_df = documents_df.filter("snapshot_key = 20250630")
    initial_table = proposals.replace_documents(
        spark, documents_df.filter("snapshot_key < 20250630"), output
    )
    with stopping_at("proposal_documents", version=2):
        proposals.replace_documents(spark, batch_df, output)
    assert collect_sorted(
        initial_table.sibling(initial_table.spec).read()
    ) == collect_sorted(initial_table.read())
    for _ in range(2):
        stored_table = proposals.replace_documents(spark, batch_df, output)
        assert_matches_sql(
            stored_table.read(), load_sql("proposal_documents_replace"), tiny
        )


def test_late_quote_with_sentinel_date_is_restated(spark, output):
    row = {"issue_date": date.max, "loaded_at": RUN_TIME, "effort_total": 2}
    inputs = {"quote_daily": table(spark, "quote_daily", [row])}
    stored_table = restate_quote_totals(spark, inputs, output, loaded_since=RUN_TIME)
    assert collect_sorted(stored_table.read()) == [(date(9999, 12, 1), None, 1, 2)]


def test_late_quotes_rewrite_only_affected_month_partitions(
    spark, tables, tmp_path, output
):
    cutoff = datetime(2025, 6, 1)
    unaffected_months = [date(2023, 9, 1)]
    initial_table = restate_quote_totals(spark, tables, output, loaded_before=cutoff)
    full_load_table = restate_quote_totals(spark, tables, str(tmp_path / "at_once"))
    for _ in range(2):
        restated_table = restate_quote_totals(
            spark, tables, output, loaded_since=cutoff
        )
        assert collect_sorted(restated_table.read()) == collect_sorted(
            full_load_table.read()
        )
    assert (
        restated_table.read(unaffected_months).inputFiles()
        == initial_table.read(unaffected_months).inputFiles()
        != []
    )
