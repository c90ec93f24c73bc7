import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from brokerpulse.llm.gru import Gru, frequency_classes
from brokerpulse.llm.language_model import fit_language_model, score_documents
from brokerpulse.llm.lexicon import build_lexicon
from brokerpulse.llm.queries import language_model_scores
from tests.llm.support import (
    documents,
    split_lowercase_words,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_same_rows, plan_of, collect_sorted, settings

END = 2
NETWORK = Gru(np.array([0, 1, 4, 9]), END, embedding_size=3, hidden_size=4)
PARAMETERS = np.random.default_rng(0).normal(
    0, 0.5, len(NETWORK.initial_parameters(np.ones(9)))
)


def reference_likelihood(symbols):
    weights = NETWORK.view(PARAMETERS)
    state, log_likelihood = np.zeros(4), 0.0
    for previous, symbol in zip([END, *symbols], symbols, strict=False):
        input_proj = np.split(
            weights.input @ weights.embedding[previous] + weights.gate_bias[:, 0], 3
        )
        hidden_proj = np.split(weights.recurrent @ state, 3)
        update_gate, reset_gate = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_index = NETWORK.class_starts.searchsorted(symbol, side="right") - 1
        start, stop = NETWORK.class_starts[class_index : class_index + 2]
        for layer, target in (
            (weights.classes, class_index),
            (weights.symbols[start:stop], symbol - start),
        ):
            exp_logits = np.exp(layer @ np.append(state, 1))
            log_likelihood += math.log(exp_logits[target] / exp_logits.sum())
    return log_likelihood


@pytest.mark.parametrize("window", [1, 7, 10_000])
def test_state_is_carried_across_windows_but_not_across_documents(window):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.choice([0, 1, 3, 4, 5, 8], length), END] for length in (3, 0, 200, 17)
    ]
    lengths = np.array([len(sequence) for sequence in sequences])
    actual = NETWORK.log_likelihoods(
        PARAMETERS, np.concatenate(sequences), lengths, window
    )
    assert actual == pytest.approx(
        [reference_likelihood(sequence) for sequence in sequences]
    )


def test_gradient_matches_finite_differences():
    batch = np.array([[5, 0, END, 8, 1, END], [3, 3, 7, 4, 6, END]])

    def compute_loss(parameters):
        return -NETWORK.log_likelihoods(
            parameters, batch.ravel(), np.array([3, 3, 6])
        ).sum()

    actual, _ = NETWORK.gradient(
        PARAMETERS, np.roll(batch, 1).T, batch.T, np.zeros((4, 2))
    )
    deltas = 1e-6 * np.eye(len(PARAMETERS))
    expected = [
        (compute_loss(PARAMETERS + delta) - compute_loss(PARAMETERS - delta)) / 2e-6
        for delta in deltas
    ]
    assert actual == pytest.approx(expected, abs=1e-6)


def test_softmax_is_numerically_stable_for_large_logits():
    shifted_params = PARAMETERS.copy()
    sequence = [4, 0, 8, 1, END]
    NETWORK.view(shifted_params).symbols[:, -1] += 1000
    actual = NETWORK.log_likelihoods(
        shifted_params, np.array(sequence), np.array([len(sequence)])
    )
    assert actual == pytest.approx([reference_likelihood(sequence)])


def test_untrained_network_predicts_unigram_distribution():
    frequencies = 1 / np.arange(1, 51)
    network = Gru(frequency_classes(frequencies), END, 4, 4)
    initial_params = network.initial_parameters(frequencies)
    log_probs = network.log_likelihoods(initial_params, np.arange(50), np.ones(50, int))
    assert np.exp(log_probs) == pytest.approx(frequencies / frequencies.sum(), rel=1e-5)


def test_counts_and_base_scores_are_exact(spark, mixed, mixed_rows):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 10 == 0

    tokenized_docs = [
        (doc_id, [*split_lowercase_words(text), None]) for doc_id, text in mixed_rows
    ]
    counts = Counter(
        word
        for doc_id, words in tokenized_docs
        if not is_held_out(doc_id)
        for word in words
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            len(words),
            sum(word in counts for word in words),
            total,
        )
        + (sum(math.log10((counts[word] + 0.1) / smoothed_total) for word in words),)
        for doc_id, words in tokenized_docs
    ]
    actual = language_model_scores(spark, mixed).collect()
    assert_same_rows([tuple(row)[:-1] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_averaged_model_beats_unigram_baseline_on_held_out_documents(
    spark, small, tmp_path
):
    corpus_df = spark.read.parquet(f"{small}/documents.parquet")
    corpus_df.repartition(4, "doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    held_out_pdf = (
        language_model_scores(spark, str(tmp_path)).where("held_out").toPandas()
    )
    assert held_out_pdf.score.sum() > 0.95 * held_out_pdf.base_score.sum()
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.95


def test_scores_are_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 200)) for doc_id in range(300)]
    )
    coalesced_scores, repartitioned_scores = (
        collect_sorted(score_documents(df, fit_language_model(df, shard_tokens=10_000)))
        for df in (docs_df.coalesce(1), docs_df.repartition(16))
    )
    assert np.array(repartitioned_scores) == pytest.approx(
        np.array(coalesced_scores), rel=1e-5
    )
    assert sum(row[-1] for row in coalesced_scores) > 1.02 * sum(
        row[-2] for row in coalesced_scores
    )


def test_scores_depend_on_word_order_but_not_lexicon_size(spark):
    train_rows = [
        (doc_id, f"{'one two three four ' * 40}{generate_text(doc_id)}")
        for doc_id in range(200)
    ]
    model = fit_language_model(
        add_colliding_columns(documents(spark, train_rows)), own_symbols=20
    )
    texts = [
        "one two three four " * 5,
        "four three two one " * 5,
        f"{generate_text('new')} unheard-of",
    ]
    docs_df = add_colliding_columns(documents(spark, enumerate(texts)))
    forward, backward, _ = scores = collect_sorted(score_documents(docs_df, model))
    assert forward[-2] == pytest.approx(backward[-2])
    assert forward[-1] > forward[-2] > backward[-1]
    small_lexicon = build_lexicon(
        model.word_counts, len(train_rows), listed=20, own_symbols=20
    )
    assert_same_rows(
        collect_sorted(score_documents(docs_df, replace(model, lexicon=small_lexicon))),
        scores,
    )


def test_join_is_salted_for_word_frequent_only_in_scoring_data(spark):
    train_df = documents(spark, [(1, generate_text(1, 200)), (2, "seldom")])
    model = fit_language_model(
        train_df, own_symbols=5, listed_words=5, phases=[(1, 0.02)]
    )
    docs_df = documents(
        spark,
        [(doc_id, f"{'seldom ' * 50}{generate_text(doc_id)}") for doc_id in range(30)],
    )
    expected = collect_sorted(score_documents(docs_df, model))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        salted_df = score_documents(docs_df, model)
        assert "_salt" in plan_of(salted_df)
        assert_same_rows(collect_sorted(salted_df), expected)


def test_all_tokens_are_out_of_vocabulary_with_empty_training_set(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df)
    ((_, n_tokens, n_known, base_score, score),) = collect_sorted(
        score_documents(documents(spark, [(1, "two words")]), model)
    )
    assert (n_tokens, n_known, base_score) == (3, 0, pytest.approx(0))
    assert -math.inf < score < 0
    assert score_documents(empty_df, model).collect() == []
