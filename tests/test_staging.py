"""Test that staging cleanup deletes intermediate results once unused, and nothing else."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from brokerpulse.defaults import AS_OF, RUN_TIME
from brokerpulse.jobs import nightly
from brokerpulse.jobs.attainment import backfill_attainment
from brokerpulse.jobs.send_queue import queue_messages
from brokerpulse.operators.components import connected_components
from brokerpulse.plans.planning.queries import advisor_book_rebalance
from brokerpulse.sources.inputs import InputFolder
from brokerpulse.sources.paths import SharedPath
from brokerpulse.sources.scratch import materialize, create_scratch_folder, staging
from tests.support import SimulatedCrash, collect_sorted, settings


def test_scope_deletes_own_folders_and_transfers_kept_folders_to_parent(spark, scratch):
    existing_df = materialize(spark.range(1), "earlier")
    with staging():
        with staging() as inner_scope:
            create_scratch_folder(spark, "plain")
            intermediate_df = materialize(spark.range(3), "step")
            result_df = inner_scope.keep(
                materialize(intermediate_df.filter("id > 0"), "result")
            )
        assert scratch.held() == ["earlier", "result"]
        assert collect_sorted(result_df) == [(1,), (2,)]
    assert scratch.held() == ["earlier"]
    assert collect_sorted(existing_df) == [(0,)]


def test_failed_scope_cleans_up_complete_and_partial_writes(spark, scratch):
    with pytest.raises(SimulatedCrash), staging():
        materialize(spark.range(3), "whole")
        with pytest.raises(Exception, match="bad row"):
            materialize(
                spark.range(9).selectExpr("if(id = 8, raise_error('bad row'), id)"),
                "half",
            )
        raise SimulatedCrash
    assert scratch.held() == []


def test_sweep_rejects_untracked_dataframe_and_deletes_nothing(spark, scratch):
    with staging() as scope:
        materialized_df = materialize(spark.range(3), "stored")
        with pytest.raises(ValueError, match="materialized in this block"):
            scope.sweep(materialized_df.filter("id > 0"))
        assert materialized_df.count() == 3


def test_scope_preserves_folders_created_by_other_threads(spark, scratch):
    with staging(), ThreadPoolExecutor(1) as pool:
        other_thread_df = pool.submit(materialize, spark.range(2), "theirs").result()
    assert other_thread_df.count() == 2


def test_caller_supplied_path_cannot_be_removed(spark, tmp_path):
    supplied_path = SharedPath(spark, tmp_path)
    assert not hasattr(supplied_path, "remove")
    assert not hasattr(supplied_path.new_folder("own") / "..", "remove")


def test_rebalance_retains_scratch_folders_for_one_iteration_at_a_time(
    spark, small, scratch
):
    rebalance_df = advisor_book_rebalance(spark, small)
    assert len(scratch.sizes) > 9
    assert max(scratch.sizes) == 7
    assert scratch.held() == ["holdings", "workloads"]
    assert not rebalance_df.filter("moved").isEmpty()


def test_connected_components_retains_at_most_two_materialized_forests(spark, scratch):
    chain_edges_df = (
        spark.range(0, 300, 1, 8)
        .selectExpr("xxhash64(id)", "xxhash64(id + 1)")
        .repartition(8)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        components_df = connected_components(chain_edges_df)
    assert len(scratch.sizes) > 2 == max(scratch.sizes)
    assert scratch.held() == ["forest"]
    assert [
        count for _, count in collect_sorted(components_df.groupBy("component").count())
    ] == [300]


def test_jobs_clean_up_scratch_folders_and_keep_output_tables(
    spark, tiny, output, scratch
):
    tables = InputFolder(spark, tiny)
    nightly.run_nightly_jobs(spark, tiny, output, RUN_TIME)
    peak_folder_count = max(scratch.sizes)
    messages_df = queue_messages(spark, tables, output, RUN_TIME)
    mart_table = backfill_attainment(
        spark, tables, output, date(2025, 5, 1), AS_OF, months_per_pass=1
    )
    assert scratch.held() == []
    assert max(scratch.sizes) == peak_folder_count
    assert not messages_df.isEmpty()
    assert mart_table.read().select("ref_month").distinct().count() == 2
