import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from brokerpulse.catalog import load_sql
from brokerpulse.llm import top_k
from brokerpulse.llm.queries import inner_product_neighbours
from brokerpulse.llm.segment_bounds import SEGMENT_LENGTHS, search_block
from brokerpulse.llm.top_k import exact_top_k, quantise
from tests.llm.support import SCHEMAS, add_colliding_columns
from tests.support import make_df, collect_sorted


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def search(vectors, segment_lengths=SEGMENT_LENGTHS):
    """Verify a block search for the first 20 vectors and return the fraction of pairs scored."""
    rows = list(enumerate(vectors.tolist()))
    block = pa.table({"vec_id": range(len(rows)), "vector": vectors.tolist()})
    actual, num_scored = search_block(block[:20], block, 5, segment_lengths)
    expected = [
        (query_id, *match)
        for query_id, _, *match in reference_top_k(rows[:20], rows, 5)
    ]
    assert list(zip(*actual.to_pydict().values(), strict=True)) == expected
    return num_scored / (20 * len(rows))


def test_sample_neighbours_match_reference_sql(spark, small):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(load_sql("inner_product_neighbours")).fetchall()
    assert collect_sorted(inner_product_neighbours(spark, small)) == sorted(expected)


@pytest.mark.parametrize(("width", "spread"), [(1, 5), (3, 1), (64, 100), (33, 10**8)])
def test_pruning_is_exact_with_ties_and_large_values(width, spread):
    search(np.random.default_rng(width).integers(-spread, spread + 1, (900, width)))


def test_finer_resolutions_prune_more():
    walks = np.random.default_rng(0).normal(size=(3000, 64)).cumsum(axis=1)
    smooth_vectors = (
        256 * walks / np.linalg.norm(walks, axis=1, keepdims=True)
    ).astype(int)
    assert search(smooth_vectors) < search(smooth_vectors, SEGMENT_LENGTHS[:1]) < 0.2


def test_handles_edge_case_vectors_across_blocks(spark):
    valid_rows = list(
        enumerate((np.random.default_rng(1).integers(-4, 5, (90, 5)) / 1024).tolist())
    )
    valid_rows += [
        (-10, [0.5]),
        (100, []),
        (110, [0.0] * 7),
        valid_rows[20],
        valid_rows[21],
        valid_rows[21],
    ]
    valid_rows += [(121, [0.0] * 8 + [2.0**127]), (130, [2.0**40, 1.0])]
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf]]
    rows = [*valid_rows, *((200, vector) for vector in invalid_vectors), (None, [1.0])]
    vectors_df = quantise(
        add_colliding_columns(make_df(spark, SCHEMAS["embeddings"], rows))
    )
    result_df = exact_top_k(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, block_components=50
    )
    quantised = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in valid_rows
    ]
    queries = {row for row in quantised if row[0] % 10 == 0}
    assert collect_sorted(result_df) == sorted(reference_top_k(queries, quantised, 5))


def neighbours(spark, rows, k, **options):
    """Return the actual and expected top-k rows for every vector whose id is a multiple of 50."""
    vectors_df = quantise(make_df(spark, SCHEMAS["embeddings"], rows))
    quantised = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    expected = reference_top_k(
        [row for row in quantised if row[0] % 50 == 0], quantised, k
    )
    result_df = exact_top_k(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, k, **options
    )
    return collect_sorted(result_df), sorted(expected)


def test_supports_any_magnitude_and_raises_only_if_returned_score_overflows(spark):
    large_value = 2.0**100
    rows = [(0, [1, 0]), (1, [1e7, 0]), (2, [0.5, 0]), (50, [0, 1e7])]
    rows += [
        (100, [3, 0, large_value, large_value]),
        (3, [1, 0, large_value, -large_value]),
        (4, [0, 0, -large_value]),
    ]
    actual, expected = neighbours(spark, rows, 5)
    assert actual == expected
    with pytest.raises(Exception, match="does not fit 64 bits"):
        neighbours(spark, rows, 6)


@pytest.mark.parametrize("boxes", [top_k.MAX_BOXES, 20])
def test_clustered_queries_prune_most_blocks_before_shuffle(spark, monkeypatch, boxes):
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.integers(-100, 100, (12, 4)), 4, axis=1)
    points = centres[rng.integers(12, size=3000)] + rng.integers(-5, 5, (3000, 16))
    probe_counts = []
    search_tiles = top_k._search_tiles

    def count_and_search(probes_df, *args):
        probe_counts.append(probes_df.count())
        return search_tiles(probes_df, *args)

    monkeypatch.setattr(top_k, "_search_tiles", count_and_search)
    monkeypatch.setattr(top_k, "MAX_BOXES", boxes)
    rows = list(enumerate((points / 256).tolist()))
    actual, expected = neighbours(spark, rows, 5, block_components=16 * 50)
    assert actual == expected
    assert sum(probe_counts) < 0.3 * 60 * 60


def test_handles_fewer_than_k_candidates(spark, empty):
    vectors_df = quantise(
        make_df(spark, SCHEMAS["embeddings"], [(0, [1.0]), (1, [-0.001])])
    )
    assert collect_sorted(exact_top_k(vectors_df, vectors_df, 5)) == [
        (0, 1, 1, -256),
        (1, 1, 0, -256),
    ]
    assert inner_product_neighbours(spark, empty).collect() == []
