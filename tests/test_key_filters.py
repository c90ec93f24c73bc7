"""Runtime filters pass every matching key with few false positives."""

import re

import pytest

from brokerpulse.operators.key_filters import (
    build_bloom_filter,
    build_range_filter,
    filter_by_keys,
)
from tests.support import (
    make_df,
    collect_plan_nodes,
    plan_of,
    collect_sorted,
    settings,
    started_jobs,
)

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def keys(spark, *values):
    return make_df(spark, "id bigint", [(value,) for value in values])


@pytest.mark.parametrize("key", ["id", "string(id)"])
def test_bloom_filter_has_no_false_negatives_and_under_one_percent_false_positives(
    spark, key
):
    df = spark.range(-100_000, 100_000).selectExpr(
        f"{key} AS key", "id % 20 = 0 AS wanted"
    )
    filtered_df = df.filter(build_bloom_filter(df.filter("wanted"), "key"))
    counts = dict(filtered_df.groupBy("wanted").count().collect())
    assert counts[True] == 10_000
    assert 0 < counts[False] < 1_900


@pytest.mark.parametrize(
    ("words", "fewest", "most"), [(100, 1_100, 4_000), (10, 20_000, 20_000)]
)
def test_bloom_filter_size_limit_only_adds_false_positives(spark, words, fewest, most):
    filtered_df = spark.range(20_000).filter(
        build_bloom_filter(spark.range(1_000), "id", max_words=words)
    )
    assert filtered_df.filter("id < 1000").count() == 1_000
    assert fewest <= filtered_df.count() <= most


@pytest.mark.parametrize("threshold", [-1, "1m"])
def test_filter_by_keys_is_semi_join_with_or_without_broadcast(spark, threshold):
    df = keys(spark, 1, 1, 2, 3, None, LOWEST)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        filtered_df = filter_by_keys(df, keys(spark, 1, 1, None, LOWEST, 9), "id")
        assert collect_sorted(filtered_df) == [(LOWEST,), (1,), (1,)]
        assert collect_sorted(filter_by_keys(df, keys(spark), "id")) == []


def test_filter_by_keys_prunes_rows_before_shuffle_without_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        filtered_df = filter_by_keys(
            spark.range(200_000), spark.range(0, 200_000, 100), "id"
        )
        shuffles = [
            node
            for node in collect_plan_nodes(filtered_df)
            if node.nodeName() == "Exchange"
        ]
    records_written = [
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    ]
    assert 2_000 < max(records_written) < 4_000


def test_broadcast_keys_skip_bloom_filter_and_start_no_jobs(spark):
    with started_jobs(spark) as jobs:
        filtered_df = filter_by_keys(spark.range(100), spark.range(3), "id")
    assert jobs == []
    assert "xxhash64" not in plan_of(filtered_df)


def test_range_filter_excludes_widest_gaps(spark):
    keys_df = keys(spark, -7, 0, 2, 3, 50, 53, 99, 99)
    filtered_df = spark.range(-100, 200).filter(
        build_range_filter(keys_df, "id", max_ranges=3)
    )
    assert [value for (value,) in collect_sorted(filtered_df)] == [
        *range(-7, 4),
        *range(50, 54),
        99,
    ]


@pytest.mark.parametrize("wanted", [[], [None], [5], [None, LOWEST, 0, HIGHEST]])
def test_range_filter_handles_null_extreme_and_empty_keys(spark, wanted):
    df = keys(spark, None, LOWEST, -(2**60), 0, 5, 2**60, HIGHEST)
    filtered_df = df.filter(build_range_filter(keys(spark, *wanted), "id"))
    assert collect_sorted(filtered_df) == [(value,) for value in wanted]


def test_range_filter_has_bounded_size_and_covers_all_keys(spark):
    keys_df = spark.range(100_000).selectExpr("id * id AS id")
    condition = build_range_filter(keys_df, "id", max_ranges=8)
    assert len(re.findall(r"\bid\b", str(condition))) <= 16
    assert keys_df.filter(condition).count() == 100_000
