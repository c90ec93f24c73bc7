import hashlib
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id, unhex

from brokerpulse.catalog import load_sql
from brokerpulse.llm import exact_dedup, queries
from brokerpulse.llm.cuckoo import CuckooFilter, FilterFullError
from brokerpulse.llm.exact_dedup import DedupIndex, digest_of, find_exact_duplicates
from brokerpulse.sources.paths import SharedPath
from tests.llm.support import (
    documents,
    generate_text,
    add_colliding_columns,
    split_words,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    sort_rows,
    plan_of,
    collect_sorted,
    settings,
    written_frames,
)

# One shuffle partition keeps the shard count low enough for small tables to fill the shards.
FEW_SHARDS = {"spark.sql.shuffle.partitions": 1}
DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def random_keys(seed, count):
    return np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, count)


def reference_dedup(rows):
    groups, results = defaultdict(list), []
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for content, sort_keys in groups.items():
        ids, digest = [key[2] for key in sorted(sort_keys)], hashlib.sha256(
            content.encode()
        )
        results += [
            (member_id, ids[0], len(ids), not i, digest.digest())
            for i, member_id in enumerate(ids)
        ]
    return sort_rows(results)


def load_cuckoo_filters(index):
    return [
        CuckooFilter(slots) for (slots,) in collect_sorted(index.filters.rows, "slots")
    ]


def assert_index_matches(index, rows):
    expected = reference_dedup(rows)
    assert collect_sorted(index.groups()) == expected
    assert sum(map(len, load_cuckoo_filters(index))) == len(
        {digest for *_, digest in expected}
    )


def test_cuckoo_filter_lookup_and_delete_at_high_load_factor():
    keys = random_keys(0, 58_000)
    cuckoo = CuckooFilter.with_room_for(58_000)
    cuckoo.insert(keys)
    assert len(bytes(cuckoo)) == 2 * 65_536
    assert 0 < cuckoo.contains(random_keys(1, 100_000)).sum() < 25
    cuckoo = CuckooFilter(bytes(cuckoo))
    cuckoo.delete(keys[::2])
    assert cuckoo.contains(keys[1::2]).all() and cuckoo.contains(keys[::2]).sum() < 10
    cuckoo.delete(keys[1::2])
    assert len(cuckoo) == 0
    with pytest.raises(KeyError):
        cuckoo.delete(keys[:1])


@pytest.mark.parametrize(
    "more", [random_keys(3, 2_000), np.full(9, 77)], ids=["many", "one often"]
)
def test_overflow_leaves_filter_unchanged(more):
    cuckoo = CuckooFilter.with_room_for(900)
    cuckoo.insert(random_keys(2, 500))
    before = bytes(cuckoo)
    with pytest.raises(FilterFullError):
        cuckoo.insert(more)
    assert bytes(cuckoo) == before


@given(st.lists(st.tuples(st.integers(-2, 1), st.integers(0, 99)), max_size=40))
def test_batch_offer_matches_sequential_insert_if_absent(key_parts):
    keys = np.array([high << 32 | low for high, low in key_parts], np.int64)
    batched = CuckooFilter.with_room_for(99)
    sequential = CuckooFilter.with_room_for(99)
    expected = []
    for key in keys[:, None]:
        expected += sequential.contains(key).tolist()
        sequential.insert(key[: not expected[-1]])
    assert batched.offer(keys).tolist() == expected
    assert len(batched) == len(sequential) and batched.contains(keys).all()


def test_exact_copies_matches_sql(spark, small):
    assert_matches_sql(
        queries.exact_copies(spark, small), load_sql("exact_copies"), small
    )


def test_dedup_matches_reference_with_edge_cases_ties_and_colliding_columns(
    spark, mixed_rows
):
    long_text = generate_text("long", 30_000)
    whitespace_rows = [
        (1, "a b"),
        (2, "a  b"),
        (3, "\tab\n"),
        (None, "a\r\fb"),
        (4, "A b"),
        (5, "a\xa0b"),
    ]
    rows = [
        *mixed_rows,
        *whitespace_rows,
        (6, long_text.replace(" ", "\v ")),
        (7, long_text + "!"),
        (8, "😀 é"),
    ]
    result_df = find_exact_duplicates(add_colliding_columns(documents(spark, rows)))
    assert collect_sorted(result_df) == reference_dedup(rows)


def test_empty_input_returns_no_rows(spark, empty, tmp_path):
    assert queries.exact_copies(spark, empty).isEmpty()
    index = DedupIndex(spark, str(tmp_path))
    index.delete(documents(spark, [(1, "absent")]))
    assert_index_matches(index, [])


def test_index_inserts_and_deletes_survive_reopen_and_crash(spark, tmp_path, scratch):
    def open_index():
        return DedupIndex(spark, str(tmp_path / "index"))

    first_batch = [(1, "a b"), (2, "ab"), (3, "c"), (None, "d")]
    second_batch = [(4, " a b"), (5, "e"), (3, "f")]
    open_index().insert(documents(spark, first_batch))
    with patch.object(
        SharedPath, "create_text", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        open_index().insert(documents(spark, second_batch))
    open_index().insert(documents(spark, second_batch))
    assert scratch.sizes and not scratch.held()
    assert_index_matches(open_index(), first_batch + second_batch)
    open_index().delete(documents(spark, [(1,), (3,), (3,), (4,), (None,), (99,)]))
    assert_index_matches(open_index(), [(2, "ab"), (5, "e")])
    open_index().insert(documents(spark, [(6, "c"), (7, "ab")]))
    assert_index_matches(open_index(), [(2, "ab"), (5, "e"), (6, "c"), (7, "ab")])


@pytest.mark.parametrize(("keys_per_shard", "shards"), [(1000, 4), (50, 24)])
def test_overflowing_filters_and_shards_are_rebuilt_from_stored_keys(
    spark, tmp_path, keys_per_shard, shards
):
    index = DedupIndex(spark, str(tmp_path), keys_per_shard)
    first_batch, second_batch = (
        [(n, f"text {n % 500}") for n in ids] for ids in (range(20), range(20, 600))
    )
    with settings(spark, FEW_SHARDS):
        index.insert(documents(spark, first_batch))
        assert (
            sum(len(bytes(cuckoo)) for cuckoo in load_cuckoo_filters(index)) < 2 * 100
        )
        index.insert(documents(spark, second_batch))
    assert index.filters.shards == shards
    assert_index_matches(index, first_batch + second_batch)


def test_false_positive_is_indexed_as_new_text_with_its_own_fingerprint(
    spark, tmp_path
):
    index = DedupIndex(spark, str(tmp_path))
    distinct_df = spark.range(60_000).selectExpr("id AS doc_id", "string(id) AS text")
    with settings(spark, FEW_SHARDS):
        index.insert(distinct_df.filter("doc_id < 30000"))
        second_batch_df = distinct_df.filter("doc_id >= 30000")
        digests_df = second_batch_df.select(digest_of(col("text")).alias("digest"))
        incoming_df = digests_df.selectExpr("*", "0L AS origin", "1L AS count")
        assert not index.filters.offer(incoming_df.limit(25_000), digests_df.limit(0))[
            1
        ].isEmpty()
        index.insert(second_batch_df)
    assert collect_sorted(index.groups().groupBy("group_size", "kept").count()) == [
        (1, True, 60_000)
    ]
    assert sum(map(len, load_cuckoo_filters(index))) == 60_000


def test_digest_collisions_are_resolved_by_content(spark, tmp_path):
    index = DedupIndex(spark, str(tmp_path))
    rows = [
        (1, "ab"),
        (2, "cd"),
        (3, "a b"),
        (4, "xyz"),
        (5, "c  d"),
        (6, "ef"),
        (7, "uvw"),
    ]
    with patch.object(
        exact_dedup, "digest_of", lambda text: unhex(F.hex(length(text)))
    ):
        index.insert(documents(spark, rows[:4]))
        index.insert(documents(spark, rows[4:]))
    assert collect_sorted(index.groups(), *DEDUP_COLUMNS) == [
        row[:-1] for row in reference_dedup(rows)
    ]


def test_stored_content_is_not_shuffled_and_hot_key_is_split_across_partitions(spark):
    docs_df = spark.range(0, 30_000, 1, 12).selectExpr(
        "id AS doc_id", "string(id * (id % 3)) AS text"
    )
    plans, original_compare = [], exact_dedup._compare
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.files.minPartitionNum": 32,
    }

    def capture_plans_and_compare(texts_df):
        plans.extend(map(plan_of, (written_dfs[0], texts_df)))
        return original_compare(texts_df)

    with settings(spark, large_scale_conf), written_frames() as written_dfs:
        with patch.object(exact_dedup, "_compare", capture_plans_and_compare):
            groups_df = find_exact_duplicates(docs_df)
        partition_sizes = collect_sorted(
            groups_df.groupBy(spark_partition_id()).count(), "count"
        )
    write_plan, fetch_plan = plans
    assert "Exchange" not in write_plan
    assert fetch_plan.count("Exchange") == 1
    assert "content" not in fetch_plan.partition("Exchange")[2]
    assert max(partition_sizes) < (5_000,)
    assert collect_sorted(groups_df.filter("doc_id = 300"), *DEDUP_COLUMNS) == [
        (300, 0, 10_000, False)
    ]
