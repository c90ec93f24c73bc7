"""Tests for the co-trained quality classifier. The junk texts are deliberately corrupted."""

import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from brokerpulse.llm.co_training import (
    VIEWS,
    CoTraining,
    _generate_pseudo_labels,
    classify_quality,
    co_train,
    score_quality,
)
from brokerpulse.llm.corpus import read_corpus
from brokerpulse.llm.quality_views import VIEW_WIDTHS, with_feature_views
from brokerpulse.llm.queries import quality_scores
from brokerpulse.llm.regression import Softmax, fit_softmax
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    documents,
    generate_text,
    add_colliding_columns,
    write_corpus,
)
from tests.support import make_df, collect_sorted

ONE_EXCHANGE = CoTraining(exchanges=1)


def test_regression_recovers_true_class_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal([5, 0, 1], [3, 1, 0], (20_000, 3))
    logits = np.column_stack(
        [0 * features[:, 0], features[:, 0] / 3 - 2, -features[:, 1]]
    )
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    expected = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    assert (
        np.abs(
            fit_softmax(features, labels, 3).probabilities(features) - expected
        ).max()
        < 0.05
    )


def test_regression_fits_100_classes_within_memory_limit():
    labels = np.arange(2_000) % 100
    features = np.eye(100)[labels] + np.random.default_rng(0).normal(
        0, 0.15, (2_000, 100)
    )
    tracemalloc.start()
    model = fit_softmax(features[:1_500], labels[:1_500], 100)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 60 << 20
    assert (
        np.mean(model.probabilities(features[1_500:]).argmax(axis=1) == labels[1_500:])
        > 0.98
    )


def test_pseudo_labels_select_most_confident_distinct_rows(spark):
    rng, quotas = np.random.default_rng(0), [7, 30]
    samples = {
        view: rng.normal(size=(300, width)) for view, width in VIEW_WIDTHS.items()
    }
    vectors = {
        view: matrix.astype("<f2")[np.arange(400) % 300]
        for view, matrix in samples.items()
    }
    teachers = {
        view: Softmax(rng.normal(size=(width, 2)) * [0, 0.15], np.zeros(2))
        for view, width in VIEW_WIDTHS.items()
    }
    rows = [(n, *[vectors[view][n].tobytes() for view in VIEWS]) for n in range(400)]
    unlabelled_df = make_df(
        spark, "doc_id bigint, content binary, metadata binary", rows
    )
    pseudo_labels = _generate_pseudo_labels(
        unlabelled_df.repartition(5), teachers, quotas, confidence=0.9
    )
    for teacher, student in (VIEWS, VIEWS[::-1]):
        probabilities = teachers[teacher].probabilities(
            vectors[teacher][:300].astype(float)
        )
        expected = [
            (label, vectors[student][row].tobytes())
            for label in (0, 1)
            for row in np.argsort(-probabilities[:, label])[: quotas[label]]
            if probabilities[row, label] >= 0.9
        ]
        assert [
            (row["label"], row[student]) for row in pseudo_labels[student].to_pylist()
        ] == expected


def test_held_out_labels_do_not_affect_query_scores(spark, tmp_path):
    rows = [
        (n, generate_text(n).replace(" ", "### " if n % 2 else " ")) for n in range(40)
    ]
    held_out_ids = {n for n in range(40) if zlib.crc32(b"%d" % n) % 5 == 0}
    results = []
    for flip in (0, 1):
        labels = [(n, (n + 1 + flip * (n in held_out_ids)) % 2, 0) for n in range(40)]
        folder = write_corpus(tmp_path / str(flip), rows, labels=labels)
        results.append(collect_sorted(quality_scores(spark, folder)))
    assert results[0] == results[1]
    assert {doc_id for doc_id, *_, held_out in results[0] if held_out} == held_out_ids


def test_held_out_predictions_are_accurate_and_calibrated(spark, small):
    docs = read_corpus(spark, small)
    labels_df = read_corpus(spark, small, "labels")
    is_held_out = col("doc_id") % 2 == 0
    scores_df = classify_quality(docs, labels_df.where(~is_held_out))
    held_out_pdf = scores_df.join(labels_df.where(is_held_out), "doc_id").toPandas()
    assert held_out_pdf.groupby("quality").kept.mean().tolist() == pytest.approx(
        [0, 1], abs=0.15
    )
    assert (held_out_pdf.kept == held_out_pdf.quality).mean() > 0.97
    for column in ("content_score", "metadata_score", "score"):
        assert ((held_out_pdf[column] - held_out_pdf.quality) ** 2).mean() < 0.04


def test_content_view_learns_unlabelled_junk_from_metadata_view(spark):
    def encode_views(content, metadata):
        view_categories = zip(VIEW_WIDTHS.values(), (content, metadata), strict=True)
        return [
            np.eye(width, dtype="<f2")[category].tobytes()
            for width, category in view_categories
        ]

    # Content category 2 is never labelled, but has the same metadata as the labelled junk.
    category_pairs = (
        [(0, 0)] * 20 + [(3, 0)] * 20 + [(4, 0)] * 20 + [(1, 1)] * 20 + [(2, 1)] * 30
    )
    rows = [
        (doc_id, *encode_views(*pair)) for doc_id, pair in enumerate(category_pairs)
    ]
    features_df = make_df(
        spark, "doc_id bigint, content binary, metadata binary", rows
    ).coalesce(1)
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in range(80)]
    labels_df = make_df(spark, SCHEMAS["labels"], labels)

    def get_content_score(model):
        return (
            score_quality(features_df.where("doc_id = 100"), model)
            .first()
            .content_score
        )

    co_trained = co_train(features_df, labels_df, ONE_EXCHANGE)
    assert co_trained.received[0]["content"] == 1
    baseline = co_train(features_df, labels_df, CoTraining(exchanges=0))
    assert get_content_score(co_trained) < 0.5 < get_content_score(baseline)


def test_content_view_is_independent_of_metadata(spark):
    docs = documents(
        spark,
        [(1, generate_text(1), "en", "one"), (2, generate_text(1), None, "other")],
    )
    first, second = with_feature_views(docs).collect()
    assert first.content == second.content
    assert first.metadata != second.metadata


def test_handles_edge_case_rows_and_labels(spark):
    clean = [(doc_id, generate_text(doc_id)) for doc_id in range(12)]
    junk = [
        (doc_id, generate_text(doc_id).replace(" ", "### ")) for doc_id in range(12, 24)
    ]
    labels = [(doc_id, int(doc_id < 12), 0) for doc_id in range(1, 23)]
    labels += [
        (0, 0, 0),
        (0, 1, 0),
        (1, 1, 0),
        (2, None, 0),
        (23, 7, 0),
        (None, 0, 0),
        (99, 0, 0),
    ]
    docs = add_colliding_columns(documents(spark, [*clean, *junk, *EDGE_CASE_ROWS]))
    results = classify_quality(
        docs, make_df(spark, SCHEMAS["labels"], labels), ONE_EXCHANGE
    ).collect()
    assert len(results) == 24 + len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in results)
    assert all(
        row.kept == (row.doc_id < 12) for row in results if row.doc_id in range(24)
    )


@pytest.mark.parametrize(("quality", "score"), [(None, 0.5), (0, 0), (1, 1)])
def test_handles_missing_labels_or_single_class(spark, quality, score):
    docs = documents(spark, [(1, generate_text(1)), (2, None)])
    labels_df = make_df(spark, SCHEMAS["labels"], [(1, quality, 0)])
    for row in classify_quality(docs, labels_df, ONE_EXCHANGE).collect():
        assert (row.score, row.kept) == (pytest.approx(score, abs=0.02), quality != 0)


def test_empty_corpus_returns_no_scores(spark, empty):
    assert quality_scores(spark, empty).collect() == []
