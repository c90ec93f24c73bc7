"""Tests that bucketed writes use all cores and skip the sort for pre-partitioned rows."""

from brokerpulse.operators.colocated import repartition_by_slot
from brokerpulse.sources.buckets import (
    BUCKET_SLOT_COLUMN,
    round_to_core_multiple,
    materialize_buckets,
)
from brokerpulse.sources.writers import OPEN_FILES_SETTING
from tests.support import collect_sorted, write_plans


def test_bucket_count_rounds_down_to_core_multiple(spark):
    cores = spark.sparkContext.defaultParallelism
    requested_counts = (1, cores, 4 * cores - 1)
    assert [round_to_core_multiple(spark, count) for count in requested_counts] == [
        1,
        cores,
        3 * cores,
    ]


def test_prepartitioned_rows_are_written_without_sort(spark):
    df = repartition_by_slot(spark.range(100), ["id"], 4)
    original_setting = spark.conf.get(OPEN_FILES_SETTING)
    with write_plans(spark) as plans:
        bucketed_df = materialize_buckets(df, "dealt", 4)
    assert plans and not any("Sort" in plan for plan in plans)
    assert collect_sorted(bucketed_df) == collect_sorted(df)
    assert spark.conf.get(OPEN_FILES_SETTING) == original_setting


def test_task_spanning_multiple_buckets_writes_one_file_per_bucket(spark):
    df = spark.range(100, numPartitions=1).toDF(BUCKET_SLOT_COLUMN)
    bucketed_df = materialize_buckets(df, "mixed", 4)
    assert len(bucketed_df.inputFiles()) == 4
    assert collect_sorted(bucketed_df) == collect_sorted(df)
