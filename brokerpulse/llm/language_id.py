"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit has a binary classifier that separates the languages with
a 1 in that position from those with a 0 (Dietterich and Bakiri, 1995). Loss-weighted decoding picks
the language whose codeword has the lowest loss, weighting each bit by its classifier's accuracy on
that language (Escalera, Pujol and Radeva, 2008). This tolerates a few misclassified bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, arrow_udf, col, lit

from brokerpulse.llm.corpus import deterministic_uniform, with_struct_fields
from brokerpulse.llm.ngrams import Ngrams, count_labels, count_ngrams
from brokerpulse.llm.regression import fit_softmax, sigmoid
from brokerpulse.llm.texts import (
    matrix_to_list_array,
    list_array_to_matrix,
    to_python_strings,
    to_struct_array,
)

UNDETERMINED = "und"
NGRAMS = Ngrams(orders=(1, 2, 3, 4), letters_only=True)
CALIBRATION_TEXTS = 500
MIN_GAP = 0.05


@dataclass(frozen=True)
class LanguageCodebook:
    """Language codewords and their fitted per-bit classifiers.

    ``codewords`` and ``reliability`` are shaped (language, bit), and ``weights`` is shaped
    (n-gram bucket, bit). A text's mean weight is the log odds that the bit is 1.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def losses(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the weighted mean probability of a codeword bit mismatch, per text and language."""
        ones = self.reliability * self.codewords
        zeros = self.reliability * ~self.codewords
        return sigmoid(-log_odds) @ ones.T + sigmoid(log_odds) @ zeros.T


def codewords(n_languages: int) -> np.ndarray:
    """Return one simplex codeword per language. Any two differ in over half of their bits.

    For up to six languages, the bits cover every possible binary split.
    """
    dimension = max(min(n_languages - 1, 5), max(n_languages - 1, 0).bit_length())
    messages = np.array(
        sorted(range(2**dimension), key=int.bit_count)[:n_languages], int
    )
    return np.bitwise_count(messages[:, None] & np.arange(1, 2**dimension)) % 2 == 1


def fit_language_codebook(
    documents: DataFrame, calibration_texts: int = CALIBRATION_TEXTS
) -> LanguageCodebook:
    """Fit on ``text`` and ``lang``, skipping rows where either is null or the text has no letters.

    Each bit's classifier compares the n-gram frequencies of its two classes, counted over all rows.
    Its scale and reliability are estimated from a sample averaging ``calibration_texts`` texts per
    language, with the total capped at that number times the language count. Languages are weighted
    equally regardless of row count. Raises if there are more than ``ngrams.MAX_LABELS`` languages.
    """
    labelled = documents.select(col("lang").cast("string").alias("label"), "text")
    labelled = labelled.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    label_counts = count_labels(labelled)
    languages = list(label_counts)
    code = codewords(len(label_counts))
    if not code.size:
        return LanguageCodebook(
            languages, code, np.zeros((1 << NGRAMS.bits, 0)), np.zeros(code.shape)
        )
    frequencies = _smoothed_frequencies(count_ngrams(labelled, languages, NGRAMS)).T
    ones, zeros = (
        (mask / mask.sum(axis=0)).astype(np.float32) for mask in (code, ~code)
    )
    weights = np.log((frequencies @ ones) / (frequencies @ zeros))

    label_ids, bit_scores = _sample_evidence(
        labelled, label_counts, weights, calibration_texts
    )
    margins = np.where(code[label_ids], bit_scores, -bit_scores)
    n_correct = 1 + np.eye(len(languages))[label_ids].T @ (margins > 0)
    scales = np.array(
        [_fit_calibration_scale(column) for column in margins.T], np.float32
    )
    return LanguageCodebook(
        languages,
        code,
        weights * scales,
        n_correct / n_correct.sum(axis=1, keepdims=True),
    )


def identify_languages(
    documents: DataFrame, codebook: LanguageCodebook, min_gap: float = MIN_GAP
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score``, ``ambiguous`` and ``accepted`` using the full ``text``.

    ``score`` ranges from 0 (no better than chance) to 1 (every bit confidently matches the
    codeword). A text is ``ambiguous`` if another language's loss is within ``min_gap`` of the best;
    exact ties go to the first language. Text that is null or has no letters is ``und`` with score 0.
    All other unambiguous texts are ``accepted``, even when an empty codebook labels them ``und``.
    Rows are scored independently, including duplicates. Empty input returns no rows.
    """
    labels = np.array([*codebook.languages, UNDETERMINED])

    @arrow_udf("lang_pred string, score double, ambiguous boolean, accepted boolean")
    def decode(column: pa.Array) -> pa.Array:
        texts = to_python_strings(column)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        losses = codebook.losses(NGRAMS.mean_weights(texts, codebook.weights))
        # Append two sentinels above any real loss so every text has a best and a second best.
        losses = np.hstack([losses, np.tile([2, 3], (len(texts), 1))])
        best, second_best = np.sort(losses)[:, :2].T
        ambiguous = has_letter & (second_best - best < min_gap)
        return to_struct_array(
            lang_pred=np.where(has_letter, labels[losses.argmin(axis=1)], UNDETERMINED),
            score=has_letter * np.clip(1 - 2 * best, 0, 1).round(6),
            ambiguous=ambiguous,
            accepted=has_letter & ~ambiguous,
        )

    return with_struct_fields(documents, decode("text"))


def _smoothed_frequencies(counts: np.ndarray, smoothing: float = 0.01) -> np.ndarray:
    """Interpolate with a shared background distribution so unseen n-grams favour no language."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    background = (frequencies.mean(axis=0) + 1 / frequencies.shape[1]) / 2
    return (1 - smoothing) * frequencies + smoothing * background


def _sample_evidence(
    labelled: DataFrame,
    label_counts: dict[str, int],
    weights: np.ndarray,
    per_language: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample distinct texts and return each one's language index and mean n-gram ``weights``."""

    @arrow_udf("array<double>")
    def score_bits(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            NGRAMS.mean_weights(to_python_strings(texts), weights)
        )

    label_id = (array_position(lit(list(label_counts)), col("label")) - 1).cast("int")
    sample_key = (
        deterministic_uniform("calibration", "text")
        * lit(list(label_counts.values()))[label_id]
    )
    candidates = labelled.filter(sample_key < per_language).select(
        sample_key.alias("ticket"),
        label_id.alias("number"),
        score_bits("text").alias("evidence"),
    )
    sample = (
        candidates.distinct()
        .orderBy("ticket", "number")
        .limit(per_language * len(label_counts))
        .toArrow()
    )
    return sample["number"].to_numpy(), list_array_to_matrix(
        sample["evidence"], weights.shape[1]
    )


def _fit_calibration_scale(margins: np.ndarray) -> float:
    """Fit the scale from raw scores to log odds. Mirroring keeps a zero score at even odds."""
    mirrored = np.concatenate([-margins, margins])[:, None]
    return fit_softmax(mirrored, np.repeat([0, 1], len(margins))).weights[0, 1]
