"""Domain classification: fit a model on labelled documents and predict per-domain posteriors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when

from brokerpulse.llm.corpus import sample_labelled_rows, with_struct_fields
from brokerpulse.llm.ngrams import Ngrams, count_labels, count_ngrams
from brokerpulse.llm.regression import Softmax, fit_softmax
from brokerpulse.llm.texts import (
    matrix_to_list_array,
    lower_case_words,
    list_array_to_matrix,
    run_offsets,
    to_python_strings,
    to_struct_array,
    sum_runs,
    iter_text_blocks,
)
from brokerpulse.operators.joins import join_lookup
from brokerpulse.sources.scratch import staging

MAX_LABELLED = 20_000
NGRAMS = Ngrams(orders=(4,))


@dataclass(frozen=True)
class DomainModel:
    """Fitted domain model. ``weights`` holds specificity scores, shaped (n-gram bucket, domain)."""

    domains: list[str]
    weights: np.ndarray
    classifier: Softmax


def derive_domain_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled document's ``doc_id`` and ``domain``: toxic, low_quality or its language.

    Duplicate labels resolve to the worst value. The domain is null if the label or language that
    determines it is null. Duplicate documents are preserved; those without an id or a label are
    dropped.
    """
    worst_labels = labels.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"), F.min("quality").alias("quality")
    )
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .when(col("quality") == 1, col("lang"))
    )
    labelled = join_lookup(
        documents.select("doc_id", "lang"), worst_labels, ["doc_id"], "inner"
    )
    return labelled.select("doc_id", domain.alias("domain"))


@staging()
def fit_domain_model(
    documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> DomainModel:
    """Fit a model on up to ``max_labelled`` texts with a single non-null ``domain`` in ``labels``.

    Features use leave-one-out n-gram counts, which avoids label leakage and keeps the softmax
    probabilities calibrated. With no labels, the model has no domains. Raises if there are more
    than ``ngrams.MAX_LABELS`` domains.
    """
    labels = labels.select("doc_id", col("domain").cast("string"))
    sample = sample_labelled_rows(
        documents.select("doc_id", "text"), labels, "domain", max_labelled
    )
    domains = list(count_labels(sample))
    counts = count_ngrams(sample, domains, NGRAMS)

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array, text_labels: pa.Array) -> pa.Array:
        examples = zip(
            to_python_strings(texts),
            map(domains.index, text_labels.to_pylist()),
            strict=True,
        )
        specificity = [
            _leave_one_out_specificity(text, domain, counts)
            for text, domain in examples
        ]
        return matrix_to_list_array(_extract_features(texts, np.array(specificity))[1])

    rows = sample.select(
        "doc_id", "label", featurize("text", "label").alias("features")
    ).toArrow()
    rows = rows.sort_by("doc_id")
    label_ids = pc.index_in(rows["label"], pa.array(domains, pa.string())).to_numpy()
    classifier = fit_softmax(
        list_array_to_matrix(rows["features"], len(domains) + 2),
        label_ids,
        len(domains),
    )
    return DomainModel(
        domains, np.ascontiguousarray(_domain_specificity(counts).T), classifier
    )


def with_domain_posteriors(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Add or replace ``n_tokens`` (the word count of ``text``) and the per-domain ``posterior``.

    Null text is treated as empty. Rows are scored independently, including duplicates.
    """

    @arrow_udf("n_tokens bigint, posterior array<double>")
    def predict_posterior(texts: pa.Array) -> pa.Array:
        n_tokens, features = _extract_features(
            texts, NGRAMS.mean_weights(to_python_strings(texts), model.weights)
        )
        posterior = matrix_to_list_array(
            model.classifier.probabilities(features).round(9)
        )
        return to_struct_array(n_tokens=n_tokens, posterior=posterior)

    return with_struct_fields(documents, predict_posterior("text"))


def _domain_specificity(
    counts: np.ndarray, smoothing: int = 5, exponent: int = 4
) -> np.ndarray:
    """Score each n-gram near 1 if it is frequent and almost exclusive to a domain, else near 0."""
    return (counts / (counts.sum(axis=0) + smoothing)) ** exponent


def _leave_one_out_specificity(
    text: str, domain: int, counts: np.ndarray
) -> np.ndarray:
    """Return a training text's mean ``_domain_specificity``, excluding its own n-gram counts."""
    buckets, text_counts = np.unique_counts(np.concatenate(list(NGRAMS.buckets(text))))
    other_counts = counts[:, buckets]
    other_counts[domain] -= text_counts
    return _domain_specificity(other_counts) @ text_counts / max(text_counts.sum(), 1)


def _extract_features(
    texts: pa.Array, specificity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word counts and features: per-domain ``specificity``, repetition rate and length."""
    word_counts, features = [], []
    for block in iter_text_blocks(texts):
        words, n_words = lower_case_words(block)
        is_repeat = np.zeros(len(words) + 1, bool)
        is_repeat[1:-1] = pc.equal(words[1:], words[:-1])
        is_repeat[run_offsets(n_words)] = False
        repetition_rate = sum_runs(is_repeat[:-1], n_words) / np.maximum(n_words, 1)
        word_counts.append(n_words)
        features.append(np.column_stack([repetition_rate, np.log1p(n_words)]))
    return np.concatenate(word_counts), np.hstack(
        [np.sqrt(specificity), np.vstack(features)]
    )
