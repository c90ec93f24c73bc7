import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from brokerpulse.catalog import load_sql
from brokerpulse.llm import queries
from brokerpulse.llm.lexical_search import Bm25, search_documents, search_index
from brokerpulse.llm.postings import Shard, build_index
from brokerpulse.llm.score_intervals import ImpactLists
from brokerpulse.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    generate_text,
    extract_terms,
    add_colliding_columns,
)
from tests.support import (
    assert_matches_sql,
    make_df,
    sort_rows,
    collect_sorted,
    settings,
)


def items(spark, rows):
    return make_df(spark, SCHEMAS["benchmark"], rows)


def reference_search(rows, query_rows, k):
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    docs = [(doc_id, counts, counts.total()) for doc_id, counts in docs if counts]
    doc_freqs = Counter(term for _, counts, _ in docs for term in counts)
    total_terms = sum(length for *_, length in docs)
    terms_by_item = defaultdict(set)
    results = []
    for item_id, text in query_rows:
        terms_by_item[item_id].update(
            extract_terms(text) if item_id is not None else ()
        )

    def score_term(term, term_freq, length):
        idf = math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 10 + 90 * length * len(docs) // total_terms
        return idf * (10**9 * term_freq // (1000 * term_freq + 8 * length_norm))

    for item_id, terms in terms_by_item.items():
        neg_scores = [
            (
                -sum(
                    score_term(term, counts[term], length)
                    for term in terms & counts.keys()
                ),
                doc_id,
            )
            for doc_id, counts, length in docs
        ]
        top_k = enumerate(sorted(neg_scores)[:k], start=1)
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in top_k
            if neg_score
        ]
    return sort_rows(results)


def build_posting_lists(impacts):
    """Build posting lists from a term-by-document impact matrix, where 0 means no posting."""
    terms, doc_indices = np.nonzero(impacts)
    sizes = np.count_nonzero(impacts, axis=1)
    return ImpactLists.sorted_from(
        impacts.shape[1], sizes, doc_indices, impacts[terms, doc_indices]
    )


@given(
    seed=st.integers(0, 10_000),
    size=st.integers(0, 400),
    levels=st.sampled_from([2, 4, 1000]),
    k=st.integers(1, 12),
    at_least=st.sampled_from([1, 6, 3000]),
)
def test_top_k_matches_brute_force_scores_and_tie_breaking(
    seed, size, levels, k, at_least
):
    rng = np.random.default_rng(seed)
    has_posting = rng.random((6, size)) < rng.random((6, 1))
    impacts = rng.integers(1, levels, (6, size)) * has_posting
    query_terms = rng.permutation(6)[:4]
    weights = rng.integers(0, 4, 4)
    doc_indices, scores, _ = build_posting_lists(impacts).top_k(
        query_terms, weights, k, at_least
    )
    exact_scores = weights @ impacts[query_terms]
    top_indices = [
        i
        for i in np.argsort(-exact_scores, kind="stable")[:k]
        if exact_scores[i] >= at_least
    ]
    assert (doc_indices.tolist(), scores.tolist()) == (
        sorted(top_indices),
        exact_scores[sorted(top_indices)].tolist(),
    )


def test_top_k_terminates_early_on_large_score_gap_or_unreachable_threshold():
    impacts = np.random.default_rng(0).integers(1, 100, (3, 10_000))
    impacts[:, 5_000:5_003] = 1_000
    posting_lists = build_posting_lists(impacts)
    query_terms = np.arange(3)
    weights = np.ones(3, np.int64)
    doc_indices, scores, postings_read = posting_lists.top_k(query_terms, weights, 3)
    assert (doc_indices.tolist(), scores.tolist(), postings_read) == (
        [5_000, 5_001, 5_002],
        [3_000] * 3,
        48,
    )
    assert posting_lists.top_k(query_terms, weights, 10)[2] > 1_000
    assert posting_lists.top_k(query_terms, weights, 10, at_least=400)[2] == 48


def test_top_hit_score_includes_posting_at_end_of_list():
    impacts = np.vstack([np.eye(1, 1_000, dtype=np.int64) * 10**6, np.arange(1, 1_001)])
    doc_indices, scores, _ = build_posting_lists(impacts).top_k(
        np.arange(2), np.ones(2, np.int64), 1
    )
    assert (doc_indices.tolist(), scores.tolist()) == ([0], [10**6 + 1])


def test_bm25_does_not_overflow_for_long_document_in_large_corpus():
    shard = Shard(*np.array([[1], [10**8], [1], [0], [5]]))
    length_norm = 10 + 90 * 10**8 // 500
    assert Bm25().impacts(shard, 10**11, 500 * 10**11) == 5 * 10**9 // (
        5_000 + 8 * length_norm
    )


def test_benchmark_query_matches_sql(spark, small):
    assert_matches_sql(
        queries.benchmark_matches(spark, small), load_sql("benchmark_matches"), small
    )


def test_search_matches_reference_on_edge_cases(spark, mixed_rows):
    query_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (50, "echo"),
        (50, "TWO"),
        (51, "unheard"),
    ]
    query_rows += [(52, generate_text("twice"))] * 2
    input_dfs = add_colliding_columns(
        documents(spark, mixed_rows)
    ), add_colliding_columns(items(spark, query_rows))
    assert collect_sorted(search_documents(*input_dfs, k=10)) == reference_search(
        mixed_rows, query_rows, 10
    )


def test_batched_search_of_sharded_index_matches_reference_with_many_duplicates(spark):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 3 else "hot", 30))
        for doc_id in range(600)
    ]
    query_rows = [
        (0, generate_text("hot", 30)),
        (1, generate_text(5, 10)),
        (2, generate_text("other", 20)),
        (3, "th"),
    ]
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 15}):
        shards_df = build_index(
            documents(spark, rows).repartition(num_partitions), shard_bytes=1
        )
        index_df = materialize(shards_df, "index")
    assert index_df.count() >= max(num_partitions, 40)
    result_df = search_index(index_df, items(spark, query_rows), k=4, block_bytes=300)
    assert collect_sorted(result_df) == reference_search(rows, query_rows, 4)


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, "?"), (2, None)], [(1, "a")])],
)
def test_empty_index_or_query_set_returns_no_rows(spark, rows, asked):
    result_df = search_documents(documents(spark, rows), items(spark, asked), k=3)
    assert result_df.columns == ["item_id", "rank", "doc_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert result_df.isEmpty()
