import math
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from brokerpulse.llm.language_id import (
    NGRAMS,
    LanguageCodebook,
    codewords,
    fit_language_codebook,
    identify_languages,
)
from brokerpulse.llm.ngrams import Ngrams, count_ngrams
from brokerpulse.llm.queries import language_predictions
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    add_colliding_columns,
    write_corpus,
)
from tests.support import collect_sorted

LABELLED_DOCS = [
    (doc_id, generate_text(doc_id, lang=lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 15)
]


@pytest.fixture(scope="module")
def code(spark):
    unusable_rows = [
        (None, None, "xx"),
        (None, "123", "yy"),
        (None, generate_text("unlabelled"), None),
    ]
    return fit_language_codebook(
        add_colliding_columns(documents(spark, LABELLED_DOCS + unusable_rows))
    )


def test_long_text_yields_each_ngram_occurrence_once():
    ngrams = Ngrams(orders=(1, 3))
    buckets = np.concatenate(list(ngrams.buckets("aB" * 50_000)))
    assert sorted(np.unique_counts(buckets).counts) == [
        1,
        1,
        2,
        49_999,
        49_999,
        50_000,
        50_000,
    ]


@pytest.mark.parametrize("languages", [2, 3, 4, 7, 33, 200])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(languages):
    code_matrix = codewords(languages)
    assert (
        min(np.mean(left != right) for left, right in combinations(code_matrix, 2))
        > 0.5
    )
    assert code_matrix.any(axis=0).all() and not code_matrix.all(axis=0).any()


def test_decoding_corrects_high_confidence_bit_errors():
    code_matrix = codewords(12)
    uniform_codebook = LanguageCodebook(
        [],
        code_matrix,
        np.empty(0),
        np.full(code_matrix.shape, 1 / code_matrix.shape[1]),
    )
    log_odds = np.where(code_matrix, 5.0, -5.0)
    log_odds[:, :7] *= -100
    assert uniform_codebook.losses(log_odds).argmin(axis=1).tolist() == list(range(12))


def test_predictions_are_accurate_on_held_out_documents(spark, small):
    labels_df = spark.read.parquet(f"{small}/documents.parquet").select(
        "doc_id", "lang"
    )
    result_pdf = language_predictions(spark, small).join(labels_df, "doc_id").toPandas()
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.99
    assert result_pdf.accepted.mean() > 0.99
    assert result_pdf.score.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "secret" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else lang)
        for doc_id, text, lang in LABELLED_DOCS
    ]
    predictions_df = language_predictions(spark, write_corpus(tmp_path, rows))
    assert collect_sorted(predictions_df, "doc_id", "lang_pred") == [
        (doc_id, lang) for doc_id, _, lang in LABELLED_DOCS
    ]


def test_prediction_uses_full_text_and_flags_ambiguous_documents(spark, code):
    texts = [
        f"{generate_text(1, 6000)} {generate_text(2, 30_000, 'de')}",
        " ".join(generate_text(3, 200, lang)[:800] for lang in SYLLABLES),
        "совсем другой язык " * 20,
    ]
    mostly_german, multilingual, unknown = identify_languages(
        documents(spark, enumerate(texts)), code
    ).collect()
    assert code.languages == sorted(SYLLABLES)
    assert (mostly_german.lang_pred, mostly_german.accepted) == ("de", True)
    assert multilingual.score < 0.5 < mostly_german.score
    assert unknown.ambiguous and not unknown.accepted


def test_every_edge_case_row_gets_a_prediction(spark, code):
    predictions = identify_languages(
        add_colliding_columns(documents(spark, EDGE_CASE_ROWS)), code
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.accepted) == ("und", 0, False)


@pytest.mark.parametrize(
    ("lang", "answer"), [("de", ("de", 1, True)), (None, ("und", 0, True))]
)
def test_prediction_is_accepted_with_at_most_one_training_language(spark, lang, answer):
    docs_df = documents(spark, [(1, "word", lang)])
    predictions_df = identify_languages(docs_df, fit_language_codebook(docs_df))
    assert collect_sorted(predictions_df, "lang_pred", "score", "accepted") == [answer]


def test_counts_and_decoding_match_reference_and_ties_pick_first_language(spark, code):
    def hash_char_ngrams(text):
        normalized = re.sub(r"[^a-z\x80-\U0010ffff]+", " ", f" {text.lower()} ")
        for order in (1, 2, 3, 4):
            for start in range(len(normalized) - order + 1):
                hash_value = 0
                for char in normalized[start : start + order]:
                    hash_value = (hash_value + ord(char)) * 0x9E3779B1 % 2**32
                yield hash_value >> 14

    def compute_loss(lang_index, text):
        log_odds = np.mean(
            [code.weights[bucket] for bucket in hash_char_ngrams(text)], axis=0
        )
        bits = zip(
            log_odds,
            code.codewords[lang_index],
            code.reliability[lang_index],
            strict=True,
        )
        return sum(
            reliability / (1 + math.exp(logit if bit else -logit))
            for logit, bit, reliability in bits
        )

    labelled_df = documents(spark, LABELLED_DOCS).withColumnRenamed("lang", "label")
    counts = count_ngrams(labelled_df, code.languages, NGRAMS)
    actual = {
        (code.languages[row], bucket): counts[row, bucket]
        for row, bucket in np.argwhere(counts)
    }
    assert actual == Counter(
        (lang, bucket)
        for _, text, lang in LABELLED_DOCS
        for bucket in hash_char_ngrams(text)
    )

    texts = [
        f"{generate_text(1, 3, a)} 12 {generate_text(2, 2, b)}"
        for a, b in combinations(SYLLABLES, 2)
    ]
    for row in identify_languages(documents(spark, enumerate(texts)), code).collect():
        (best_loss, best_lang), (second_loss, _), *_ = sorted(
            (compute_loss(lang_index, row.text), lang)
            for lang_index, lang in enumerate(code.languages)
        )
        assert (row.lang_pred, row.ambiguous) == (
            best_lang,
            second_loss - best_loss < 0.05,
        )
        assert row.score == pytest.approx(max(1 - 2 * best_loss, 0), abs=1e-4)

    zero_weight_codebook = LanguageCodebook(
        ["aa", "bb"], codewords(2), 0 * code.weights[:, :1], np.ones((2, 1))
    )
    tied_df = identify_languages(documents(spark, [(1, "word")]), zero_weight_codebook)
    assert collect_sorted(tied_df, "lang_pred", "ambiguous") == [("aa", True)]


def test_empty_input_returns_no_predictions(spark, empty):
    assert language_predictions(spark, empty).collect() == []
