import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from brokerpulse.llm import queries
from brokerpulse.llm.importance import (
    bottom_k_condition,
    fit_importance,
    resample,
    with_importance,
)
from brokerpulse.llm.word_runs import WordNgrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_text_rows,
    extract_terms,
    add_colliding_columns,
    write_corpus,
)
from tests.support import make_df, sort_rows, collect_sorted, settings, written_frames


def hash_ngrams(text, n):
    words = extract_terms(text)
    ngrams = (" ".join(words[start : start + n]) for start in range(len(words) - n + 1))
    return [zlib.crc32(ngram.encode()) % 10_000 for ngram in ngrams]


def extract_features(text):
    return [bucket for n in (1, 2, 3) for bucket in hash_ngrams(text, n)]


def gumbel_noise(doc_id):
    uniform = (
        int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
    ) / 2**32
    return math.floor(-1000 * math.log(-math.log(uniform)))


def reference_importance(rows, target_rows):
    corpus_counts = Counter(
        bucket for _, text in rows for bucket in extract_features(text)
    )
    target_counts = Counter(
        bucket for _, text in target_rows for bucket in extract_features(text)
    )
    corpus_size = corpus_counts.total() + 10_000
    target_size = target_counts.total() + 10_000
    ratios = [
        (target_counts[bucket] + 1)
        * corpus_size
        / ((corpus_counts[bucket] + 1) * target_size)
        for bucket in range(10_000)
    ]
    results, candidates = [], []
    for doc_id, text in rows:
        features = extract_features(text)
        weight = sum(math.floor(1000 * math.log(ratios[bucket])) for bucket in features)
        score = None if doc_id is None else weight + gumbel_noise(doc_id)
        results.append([doc_id, len(features), weight, score, None])
        if doc_id is not None and len(extract_terms(text)) >= 20:
            candidates.append(results[-1])
    candidates.sort(key=lambda result: (-result[3], result[0]))
    for rank, result in enumerate(candidates[: 5 * len(candidates) // 100], start=1):
        result[4] = rank
    return sort_rows(map(tuple, results))


def assert_ngram_hashes_match_reference(texts):
    hashes_by_order = WordNgrams().of(pa.array(texts, pa.large_string()))
    for n, (buckets, counts) in enumerate(hashes_by_order, start=1):
        actual = [
            doc_buckets.tolist()
            for doc_buckets in np.split(buckets, counts.cumsum()[:-1])
        ]
        assert actual == [hash_ngrams(text, n) for text in texts]


@given(
    st.lists(st.text("aB9é😀 ._[`{\x00\x7f\xa0", max_size=30) | st.text(), min_size=1)
)
def test_ngram_hashes_match_reference_and_respect_document_boundaries(texts):
    assert_ngram_hashes_match_reference(texts)


def test_ngram_hashes_for_word_lengths_within_and_beyond_lookup_table():
    lengths = [*range(1, 70), 70_000, 1]
    assert_ngram_hashes_match_reference([" ".join("x" * length for length in lengths)])


def test_importance_sample_matches_reference_on_edge_cases(spark, mixed_rows, tmp_path):
    target_rows = [
        (None, generate_text("target", 400)),
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        *mixed_rows[:3],
    ]
    result_df = queries.importance_sample(
        spark, write_corpus(tmp_path, mixed_rows, benchmark=target_rows)
    )
    columns = ("doc_id", "n_features", "weight", "score", "rank")
    assert result_df.dtypes == [(name, "bigint") for name in columns]
    assert collect_sorted(result_df) == reference_importance(mixed_rows, target_rows)


def test_importance_sample_matches_reference_on_sample_corpus(spark, small):
    expected = reference_importance(
        read_text_rows(small), read_text_rows(small, "benchmark")
    )
    assert collect_sorted(queries.importance_sample(spark, small)) == expected


def test_empty_tables(spark, mixed, mixed_rows, empty):
    assert collect_sorted(
        queries.importance_sample(spark, mixed)
    ) == reference_importance(mixed_rows, [])
    assert queries.importance_sample(spark, empty).isEmpty()


def test_resample_ranks_across_partitions_with_ties_and_duplicates_at_cutoff(spark):
    tied_rows = [
        (doc_id, 20, 7 - gumbel_noise(doc_id))
        for doc_id in range(-50, 50)
        for _ in range(3)
    ]
    weighted_df = make_df(
        spark, "doc_id long, n_words long, weight long", tied_rows
    ).repartition(4)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        with written_frames() as written_dfs:
            sampled_df = resample(weighted_df, percent=33.4).filter("rank IS NOT NULL")
    expected = [(i + 1, i // 3 - 50, 7) for i in range(100)]
    assert collect_sorted(sampled_df, "rank", "doc_id", "score") == expected
    assert [df.count() for df in written_dfs] == [300, 100]


@pytest.mark.parametrize("size", [0, 1, 2, 4, 5, 6])
def test_bottom_k_condition_handles_full_int64_range(spark, size):
    values = [
        (-(2**63), 1),
        (-(2**63), 2),
        (0, 0),
        (2**63 - 1, -(2**63)),
        (2**63 - 1, 0),
    ]
    df = make_df(spark, "first long, second long", values)
    selected_df = df.filter(bottom_k_condition(df, [col("first"), col("second")], size))
    assert collect_sorted(selected_df) == values[:size]


def test_resample_follows_target_distribution_and_preserves_extra_columns(spark):
    languages = ["en", "de", "fr", "es"] * 10
    rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    corpus_df = add_colliding_columns(documents(spark, rows))
    model = fit_importance(
        corpus_df,
        add_colliding_columns(
            documents(spark, [(0, generate_text("aim", 3000, "fr"))])
        ),
    )
    sampled_df = resample(with_importance(corpus_df, model), percent=25).filter(
        "rank IS NOT NULL"
    )
    assert (
        collect_sorted(sampled_df, "lang", "n_words", "row", "`a.b`")
        == [("fr", 60, "extra", "extra")] * 10
    )
    with pytest.raises(ValueError, match="percent"):
        resample(corpus_df, percent=101)
