import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, count, expr, lit, rand, spark_partition_id

from brokerpulse.operators import joins, levels, ranking, timelines, updates
from brokerpulse.operators.allocation import allocate_capped_shares, fit_to_totals
from brokerpulse.operators.bounded import collect_bounded
from brokerpulse.operators.components import connected_components, contract_to_stars
from brokerpulse.operators.periods import comparison_spans
from tests.support import (
    assert_same_rows,
    make_df,
    plan_of,
    collect_sorted,
    settings,
    started_jobs,
)

KEY_VALUE_SCHEMA = "key int, value string"
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def target(spark):
    return make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(1, "own"), (2, "own"), (3, "own"), (4, None), (None, None)],
    )


@pytest.fixture
def source(spark):
    return make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(1, "new"), (2, None), (4, "new"), (5, "new"), (None, "new")],
    )


@pytest.fixture
def hot_facts(spark):
    """Return skewed data in 24 partitions, where a third of the rows are duplicates of key 0."""
    return spark.range(0, 90_000, 1, 24).selectExpr("if(id % 3 = 0, 0, id) AS key")


def test_update_overwrites_matches_even_with_null(target, source):
    updated_df = updates.update_from(target, source, ["key"])
    assert collect_sorted(updated_df) == [
        (None, None),
        (1, "new"),
        (2, None),
        (3, "own"),
        (4, "new"),
    ]


def test_overwrite_nulls_unmatched_rows_that_meet_condition(target, source):
    updated_df = updates.overwrite_from(target, source, ["key"], where="key >= 3")
    assert collect_sorted(updated_df) == [
        (None, None),
        (1, "own"),
        (2, "own"),
        (3, None),
        (4, "new"),
    ]


def test_fill_updates_only_nulls(target, source):
    filled_df = updates.fill_from(target, source, ["key"], "value")
    assert collect_sorted(filled_df) == [
        (None, None),
        (1, "own"),
        (2, "own"),
        (3, "own"),
        (4, "new"),
    ]


def test_merge_updates_protects_and_inserts(target, source):
    duplicated_df = source.unionByName(source.filter("key IN (1, 5)"))
    merged_df = updates.merge_upsert(
        target, duplicated_df, ["key"], ["value"], col("value") == "own"
    )
    assert collect_sorted(merged_df) == [
        (None, None, "untouched", 0),
        (None, "new", "inserted", 0),
        (1, "new", "updated", 2),
        (2, None, "updated", 1),
        (3, "own", "untouched", 0),
        (4, None, "protected", 1),
        (5, "new", "inserted", 0),
        (5, "new", "inserted", 0),
    ]


def test_count_merge_actions_matches_upsert_without_join(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([1, 2, None]), rng.choice([0] * 20 + [None, *range(40)]), *side)
        for side in [(True, "own"), (True, "kept"), (True, None), (False, "new")] * 60
    ]
    df = make_df(spark, "part int, key int, is_target boolean, value string", rows)
    keys = ["part", "key"]
    update_condition = col("value") == "own"
    merge_inputs = df.filter("is_target"), df.filter("NOT is_target")
    expected = Counter()
    for row in updates.merge_upsert(
        *merge_inputs, keys, ["value"], update_condition
    ).collect():
        expected[row.part, row.action] += 1
        expected[row.part, "conflicts"] += (
            row.action == updates.UPDATED and row.matches > 1
        )
    counts_df = updates.count_merge_actions(
        df, col("is_target"), keys, update_condition, by=["part"]
    )
    count_cols = counts_df.columns[1:]
    actual = Counter(
        {
            (row.part, name): row[name]
            for row in counts_df.collect()
            for name in count_cols
        }
    )
    assert actual == expected and all(actual[1, name] for name in count_cols)
    assert "Join" not in plan_of(counts_df)


def test_merge_raises_on_conflicting_updates(spark, target):
    conflicting_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "this"), (1, "that")])
    with pytest.raises(SparkRuntimeException, match="different values"):
        updates.merge_upsert(
            target, conflicting_df, ["key"], ["value"], lit(True)
        ).collect()


def test_replace_by_key_replaces_all_matching_rows_and_keeps_null_keys(spark):
    existing_df = make_df(
        spark, KEY_VALUE_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    incoming_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "e"), (None, "f")])
    replaced_df = updates.replace_by_key(existing_df, incoming_df, ["key"])
    assert collect_sorted(replaced_df) == [(None, "d"), (None, "f"), (1, "e"), (2, "c")]


def test_lookup_join_supports_aqe_skew_splitting(spark, hot_facts):
    df = hot_facts.withColumn("payload", expr("sha2(string(rand(1)), 256)"))
    skew_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        joined_df = joins.join_lookup(df, hot_facts.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_salted_join_spreads_duplicate_hot_key_rows_and_matches_left_join(
    spark, hot_facts
):
    lookup_df = spark.range(0, 50_000).selectExpr("id AS key", "id + 1 AS found")
    with settings(
        spark, NO_BROADCAST | NO_COALESCING | {"spark.sql.shuffle.partitions": 32}
    ):
        joined_df = joins.join_lookup_salted(hot_facts, lookup_df, "key")
        partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
        assert max(row["count"] for row in partition_counts_df.collect()) < 9_000
        assert collect_sorted(joined_df) == collect_sorted(
            hot_facts.join(lookup_df, "key", "left")
        )


@pytest.mark.parametrize(("threshold", "salted"), [("10m", False), ("10k", True)])
def test_salted_join_counts_keys_only_if_lookup_exceeds_broadcast_threshold(
    spark, hot_facts, threshold, salted
):
    lookup_df = spark.range(0, 50_000).selectExpr("id AS key", "id + 1 AS found")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        with started_jobs(spark) as jobs:
            joined_df = joins.join_lookup_salted(hot_facts, lookup_df, "key")
        plan = plan_of(joined_df)
        assert (
            bool(jobs)
            == ("_salt" in plan)
            == ("BroadcastHashJoin" not in plan)
            == salted
        )
        assert joined_df.exceptAll(hot_facts.join(lookup_df, "key", "left")).isEmpty()
        assert joined_df.count() == 90_000


def test_fan_out_accepts_few_or_no_values_and_raises_above_limit(spark, target):
    choices_df = make_df(spark, "choice int", [(7,), (8,), (8,)])
    assert joins.fan_out(target, choices_df, "choice").count() == 10
    assert joins.fan_out(target, choices_df.limit(0), "choice").count() == 0
    with pytest.raises(Exception, match="more than 1 values"):
        joins.fan_out(target, choices_df, "choice", limit=1).collect()


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), limit=5)) == 5
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_bounded(spark.range(6), limit=5)


def test_top_k_applies_partial_limit_before_shuffle(hot_facts):
    top_k_df = ranking.top_k_per_group(
        hot_facts.withColumn("order", rand(1)), ["key"], ["order"], 3
    )
    assert "row_number(), 3, Partial" in plan_of(top_k_df)


def test_bucketed_prefix_sums_match_reference(spark):
    rng = random.Random(2)
    positions = [
        rng.randrange(-(10**digits), 10**digits) for digits in [*range(9)] * 17
    ]
    positions += [0, *range(10**8, 10**8 + 30)]
    rows = [
        (rng.choice([1, 2, None]), rng.choice(positions), rng.randrange(9))
        for _ in range(600)
    ]
    actual_df = ranking.compute_prefix_sums(
        make_df(spark, "grp int, position bigint, amount int", rows),
        ["grp"],
        "position",
        {"before": col("amount")},
    )
    expected = {
        (group, position, sum(a for g, p, a in rows if g == group and p < position))
        for group, position, _ in rows
    }
    assert_same_rows(collect_sorted(actual_df), list(expected))


def test_aggregate_by_level_distinguishes_null_ids_from_rollup_nulls(spark):
    df = make_df(spark, "team int, region int", [(1, 9), (None, 9), (None, None)])
    level_keys = {"team": ["team"], "region": ["region"]}
    counts_df = levels.aggregate_by_level(df, level_keys, [], [count("*").alias("n")])
    assert collect_sorted(counts_df, "org_level", "team", "region", "n") == [
        ("region", None, None, 1),
        ("region", None, 9, 2),
        ("team", None, None, 2),
        ("team", 1, None, 1),
    ]


def test_only_exact_zeros_are_filled_from_nearest_nonzero_ancestor(spark):
    parents_df = make_df(
        spark,
        "org_level string, team int, region int, rate int",
        [
            ("team", 1, None, 7),
            ("team", 2, None, 0),
            ("team", None, None, 5),
            ("region", None, 1, 9),
        ],
    )
    cases = [
        (1, 1, 5, 5),
        (1, 1, -3, -3),
        (1, 1, None, None),
        (1, 1, 0, 7),
        (2, 1, 0, 9),
    ]
    cases += [(3, 1, 0, 9), (None, 1, 0, 9), (2, 2, 0, 0)]
    leaves_df = make_df(spark, "team int, region int, rate int, expected int", cases)
    filled_df = levels.fill_zeros_from_parents(
        leaves_df, parents_df, {"team": "team", "region": "region"}, [], ["rate"]
    )
    assert [row.rate == row.expected for row in filled_df.collect()] == [True] * len(
        cases
    )


@pytest.mark.parametrize(
    ("day", "aligned", "prev_ly", "ytd", "ytd_ly"),
    [
        (date(2025, 6, 21), False, "2405-2405", "2501-2505", "2401-2405"),
        (date(2025, 2, 1), False, "2401-2401", "2501-2501", "2401-2401"),
        (date(2025, 1, 19), False, "2412-2412", "2501-2501", "2401-2412"),
        (date(2025, 1, 19), True, "2312-2312", "2501-2501", "2401-2401"),
    ],
)
def test_comparison_spans_including_january_rules(day, aligned, prev_ly, ytd, ytd_ly):
    spans = {
        name: f"{span.first:%y%m}-{span.last:%y%m}"
        for name, span in comparison_spans(day, aligned).items()
    }
    assert (spans["prev_ly"], spans["ytd"], spans["ytd_ly"]) == (prev_ly, ytd, ytd_ly)


def test_as_of_join_uses_latest_row_even_if_value_is_null(spark):
    changes = [(1, 2, "a"), (1, 5, None), (None, 0, "x")]
    left_rows = [(1, None), (1, 1), (1, 2), (1, 4), (1, 9), (None, 3), (2, 3)]
    history_df = make_df(spark, "key int, at int, value string", changes)
    left_df = make_df(spark, "key int, at int", left_rows)
    assert collect_sorted(timelines.join_as_of(left_df, history_df, ["key"], "at")) == [
        (None, 3, None),
        (1, None, None),
        (1, 1, None),
        (1, 2, "a"),
        (1, 4, "a"),
        (1, 9, None),
        (2, 3, None),
    ]


def test_finds_next_event_within_and_across_hours(spark):
    rng = random.Random(3)
    timestamps = [
        datetime(2025, 3, 8, 20) + timedelta(minutes=10 * step) for step in range(200)
    ]
    rows = [(i % 3, rng.choice(timestamps), rng.random() < 0.2) for i in range(400)]
    events_df = make_df(spark, "key int, at timestamp_ntz, is_event boolean", rows)
    actual_df = timelines.with_next_event_time(
        events_df, ["key"], "at", col("is_event"), "next"
    )
    expected = [
        (
            key,
            ts,
            is_event,
            min((t for k, t, e in rows if e and k == key and t >= ts), default=None),
        )
        for key, ts, is_event in rows
    ]
    assert_same_rows(collect_sorted(actual_df), expected)


@pytest.mark.parametrize(
    "layout",
    [{}, NO_COALESCING | NO_BROADCAST, {"spark.sql.adaptive.enabled": False}],
    ids=["one task", "many tasks", "not adaptive"],
)
def test_connected_components_of_chain_star_and_ring_graphs(spark, layout):
    rng = random.Random(4)
    ids = rng.sample(range(-(10**12), 10**12), 900)
    chain = ids[:400]
    star = sorted(ids[400:890])
    ring = ids[890:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[-1], node) for node in star)]
    edges += 2 * list(zip(ring, ring[1:] + ring[:1], strict=True))
    with settings(spark, layout):
        actual = dict(
            connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
        )
    assert actual == {
        node: min(component)
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    }


def test_top_k_candidates_include_ties(spark):
    scores = [(1, score) for score in (-5, 1, 2, 2, 9, None)] + [
        (None, 3),
        (None, -4),
        (None, -9),
    ]
    actual_df = ranking.top_k_candidates(
        make_df(spark, "grp int, count int", scores), ["grp"], "count", 2
    )
    assert collect_sorted(actual_df) == [(None, -4), (None, 3), (1, 2), (1, 2), (1, 9)]


def test_contract_to_stars_merges_hub_whose_edges_exceed_memory_limit():
    edge_batches = [
        np.array([[1000] * 10, range(start, start + 10)]) for start in range(0, 100, 10)
    ]
    output_batches = list(contract_to_stars(edge_batches[::-1], in_memory=20))
    parents = [
        (row["node"], row["parent"])
        for batch in output_batches
        for row in batch.to_pylist()
    ]
    assert max(map(len, output_batches)) <= 20
    assert sorted(node for node, _ in parents) == [*range(1, 100), 1000]
    assert all(parent < node for node, parent in parents)


def test_capped_allocation_redistributes_excess_until_other_rows_reach_cap(spark):
    df = make_df(
        spark,
        "grp int, amount decimal(18,2), weight decimal(18,2)",
        [(1, 100, 1000), (1, 100, 20), (1, 100, 1), (1, 100, 1), (2, 40, 3)],
    )
    cap = col("amount") * Decimal("1.5")
    allocated_df = allocate_capped_shares(
        df, "grp", col("amount"), col("weight"), cap, "share"
    )
    expected = [
        (1, 1, 50.0),
        (1, 1, 50.0),
        (1, 20, 150.0),
        (1, 1000, 150.0),
        (2, 3, 40.0),
    ]
    assert_same_rows(collect_sorted(allocated_df, "grp", "weight", "share"), expected)


@pytest.mark.parametrize("contrast", [10, 10**7], ids=["mild", "nearly separate"])
def test_fit_to_totals_matches_row_and_column_totals_by_scaling_only(spark, contrast):
    weights = 1 + contrast * np.array([[1.0, 0, 0], [0, 1, 0], [0, 1, 1], [1, 0, 0]])
    row_totals = [10.0, 200.0, 30.0, 60.0]
    column_totals = [70.5, 129.5, 100.0]
    matrix = zip(row_totals, weights.tolist(), strict=True)
    df = make_df(spark, "total double, cells array<double>", matrix)
    cells_by_total = dict(fit_to_totals(df, "cells", "total", column_totals).collect())
    fitted = np.array([cells_by_total[total] for total in row_totals])
    assert fitted.sum(axis=1) == pytest.approx(row_totals, rel=1e-9)
    assert fitted.sum(axis=0) == pytest.approx(column_totals, rel=1e-9)
    factors = fitted / weights
    assert factors / factors[:, :1] == pytest.approx(
        np.tile(factors[0] / factors[0, 0], (4, 1))
    )
