"""Tests for the corpus pipeline. The password and junk documents are synthetic test data."""

import pytest

import corpus_pipeline
from brokerpulse.llm.corpus import DOCUMENT_COLUMNS
from brokerpulse.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    encode_text,
    add_colliding_columns,
    write_corpus,
)

LANGUAGES = ["en"] * 52 + ["de"] * 16 + ["fr"] * 16 + ["es"] * 10
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 400, lang), lang)
    for doc_id, lang in enumerate(LANGUAGES)
]
JUNK_DOCS = [
    (doc_id, generate_text(doc_id, 400).replace(" ", "!! "), "en")
    for doc_id in range(100, 160)
]
INJECTED_DOCS = [
    (200, None, "en"),
    (201, "1 2 3", "en"),
    (202, CLEAN_DOCS[0][1], "en"),
    (203, f"{CLEAN_DOCS[1][1].upper()} he", None),
    (204, f"{generate_text('leak')} password=made-up-for-the-test", "en"),
]
LABELS = [(doc_id, int(doc_id < 100), 0) for doc_id, _, _ in CLEAN_DOCS + JUNK_DOCS]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    folder = write_corpus(
        tmp_path, CLEAN_DOCS + JUNK_DOCS + INJECTED_DOCS, labels=LABELS
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(DOCUMENT_COLUMNS)
        docs = materialize(stage(spark, docs, folder), name)
        results.append(docs.collect())
    identified, deduplicated, masked, mixed, packed = (
        {r.doc_id: r for r in rows} for rows in results
    )
    clean_ids, junk_ids = (
        {doc_id for doc_id, _, _ in rows} for rows in (CLEAN_DOCS, JUNK_DOCS)
    )

    assert identified.keys() == clean_ids | junk_ids | {202, 203, 204}
    assert deduplicated.keys() == clean_ids | junk_ids | {204}
    assert masked[204].text == f"{generate_text('leak')} password=[REDACTED]"
    assert masked[204].n_chars == len(masked[204].text)
    assert masked | {204: deduplicated[204]} == deduplicated
    assert len(mixed.keys() & clean_ids) > 0.95 * len(clean_ids)
    assert 0 < len(mixed.keys() & junk_ids) < 0.25 * len(junk_ids)
    assert packed.keys() == mixed.keys()
    expected_tokens = sum(
        len(encode_text("byte_bpe_50k.json", row.text)) + 1 for row in mixed.values()
    )
    assert sum(piece.length for piece in results[-1]) == expected_tokens


@pytest.mark.parametrize(
    ("name", "rows"),
    [("language_id", 13), ("simhash_dedup", 14), ("secret_scan", 19), ("mixing", 19)],
)
def test_stage_handles_edge_case_rows_without_languages_or_labels(
    spark, empty, name, rows
):
    docs = documents(spark, EDGE_CASE_ROWS)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, add_colliding_columns(docs), empty
    )
    assert result_df.dtypes == docs.dtypes
    assert len(result_df.collect()) == rows


def test_packing_handles_edge_case_rows(spark, empty):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, add_colliding_columns(documents(spark, EDGE_CASE_ROWS)), empty
    )
    assert pieces_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)


def test_rare_language_does_not_shrink_mixture(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    clean_labels_df = spark.read.parquet(f"{small}/labels.parquet").filter(
        "quality = 1 AND toxic = 0"
    )
    rare_lang_df = (
        docs.filter("lang = 'es'")
        .join(clean_labels_df, "doc_id", "left_semi")
        .orderBy("doc_id")
        .limit(5)
    )
    other_langs_df = docs.filter("lang != 'es'")
    chars_without_rare, chars_with_rare = (
        corpus_pipeline.mix_domains(spark, df, small)
        .groupBy()
        .sum("n_chars")
        .first()[0]
        for df in (other_langs_df, other_langs_df.union(rare_lang_df))
    )
    assert chars_with_rare == pytest.approx(chars_without_rare, rel=0.05)
    assert chars_without_rare > 0.7 * other_langs_df.groupBy().sum("n_chars").first()[0]


def test_empty_corpus_returns_no_rows_and_cleans_up_intermediates(
    spark, empty, scratch
):
    assert corpus_pipeline.run(spark, empty).collect() == []
    assert scratch.held() == ["packing"]
