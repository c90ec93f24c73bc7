"""A semi-supervised quality classifier trained on a few labels and the full unlabelled corpus.

Co-training (Blum and Mitchell, 1998): one classifier per feature view is fitted on the labelled
sample. In each round both score all remaining documents, and each one's most confident predictions
become pseudo-labels for the other. The two are then calibrated and combined using out-of-fold
predictions on the labelled documents.

Texts are read once; each round scans only the materialized views. The training set is capped at
``max_labelled + exchanges * growth`` rows.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, lit

from brokerpulse.llm.corpus import sample_labelled_rows, with_struct_fields
from brokerpulse.llm.quality_views import VIEW_WIDTHS, view_matrix, with_feature_views
from brokerpulse.llm.regression import Softmax, fit_softmax, sigmoid
from brokerpulse.llm.texts import to_struct_array
from brokerpulse.operators.ranking import top_k_candidates, top_k_per_group
from brokerpulse.sources.scratch import materialize, staging

VIEWS = tuple(VIEW_WIDTHS)

_VIEW_PENALTY = 1e-5
_CALIBRATION_PENALTY = 1e-3
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class CoTraining:
    """Each round allows ``growth`` more pseudo-labels per view, subject to ``min_confidence``."""

    max_labelled: int = 8000
    exchanges: int = 3
    growth: int = 300
    min_confidence: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    classifiers: Mapping[str, Softmax]
    calibrations: Mapping[str, Softmax]
    combination: Softmax
    # Number of pseudo-labels each view received, per round.
    received: list[dict[str, int]]


def classify_quality(
    documents: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()
) -> DataFrame:
    """Co-train on the documents; return ``doc_id`` and the ``score_quality`` columns per row."""
    views = materialize(with_feature_views(documents).select("doc_id", *VIEWS), "views")
    return score_quality(views, co_train(views, labels, settings)).drop(*VIEWS)


@staging()
def co_train(
    views: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()
) -> QualityModel:
    """Train on ``with_feature_views`` output and ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Other label values, nulls and documents with conflicting labels are ignored. Pseudo-labels
    follow the class proportions of the labelled sample, and duplicate documents count once.
    """
    views = views.select("doc_id", *VIEWS)
    labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    sample = sample_labelled_rows(views, labels, "quality", settings.max_labelled)
    unlabelled = views.join(broadcast(sample.select("doc_id")), "doc_id", "left_anti")
    training = sample.toArrow().sort_by(
        [("label", "ascending"), ("doc_id", "ascending")]
    )
    priors = np.bincount(training["label"].to_numpy(), minlength=2) / max(
        len(training), 1
    )

    classifiers = {view: _fit_view_classifier(view, training) for view in VIEWS}
    pseudo_label_counts = []
    pseudo_labels = dict.fromkeys(VIEWS, training[:0])
    for round_number in range(1, settings.exchanges + 1):
        quotas = [math.ceil(round_number * settings.growth * prior) for prior in priors]
        pseudo_labels = _generate_pseudo_labels(
            unlabelled, classifiers, quotas, settings.min_confidence
        )
        classifiers = {
            view: _fit_view_classifier(view, training, pseudo_labels[view])
            for view in VIEWS
        }
        pseudo_label_counts.append({view: len(pseudo_labels[view]) for view in VIEWS})

    def fit_calibrator(log_odds: np.ndarray) -> Softmax:
        return fit_softmax(
            log_odds, training["label"].to_numpy(), penalty=_CALIBRATION_PENALTY
        )

    raw_log_odds = {
        view: _out_of_fold_log_odds(view, training, pseudo_labels[view])
        for view in VIEWS
    }
    calibrations = {view: fit_calibrator(raw_log_odds[view]) for view in VIEWS}
    calibrated = np.column_stack(
        [calibrations[view].log_odds(raw_log_odds[view]) for view in VIEWS]
    )
    return QualityModel(
        classifiers, calibrations, fit_calibrator(calibrated), pseudo_label_counts
    )


def score_quality(
    views: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``content_score``, ``metadata_score``, the combined ``score`` and ``kept``.

    Scores are the probability that a document is high quality; ``kept`` is ``score >= threshold``.
    A model trained without labels always returns 0.5, and one trained on a single class always
    predicts it. Rows are scored independently, including those with null or duplicate IDs. Empty
    input yields empty output.
    """

    @arrow_udf(
        "content_score double, metadata_score double, score double, kept boolean"
    )
    def score_batch(content: pa.Array, metadata: pa.Array) -> pa.Array:
        calibrated = [
            model.calibrations[view].log_odds(
                _log_odds(model.classifiers, view, vectors)
            )
            for view, vectors in zip(VIEWS, (content, metadata), strict=True)
        ]
        combined = model.combination.log_odds(np.column_stack(calibrated))
        content_score, metadata_score, score = sigmoid(
            np.array([*calibrated, combined])
        ).round(6)
        return to_struct_array(
            content_score=content_score,
            metadata_score=metadata_score,
            score=score,
            kept=score >= threshold,
        )

    return with_struct_fields(views, score_batch(*VIEWS))


def _out_of_fold_log_odds(
    view: str, labelled: pa.Table, pseudo_labels: pa.Table
) -> np.ndarray:
    """Return out-of-fold log-odds. Rows are sorted by class, so the folds are stratified."""
    folds = np.arange(len(labelled)) % _CALIBRATION_FOLDS
    log_odds = np.zeros((len(labelled), 1))
    for fold in np.unique(folds):
        fold_classifiers = {
            view: _fit_view_classifier(
                view, labelled.filter(folds != fold), pseudo_labels
            )
        }
        log_odds[folds == fold] = _log_odds(
            fold_classifiers, view, labelled[view].filter(folds == fold)
        )
    return log_odds


def _fit_view_classifier(view: str, *examples: pa.Table) -> Softmax:
    features = np.vstack([view_matrix(table[view], view) for table in examples])
    labels = np.concatenate([table["label"].to_numpy() for table in examples])
    return fit_softmax(features, labels, penalty=_VIEW_PENALTY, standardise=False)


def _log_odds(
    classifiers: Mapping[str, Softmax], view: str, vectors: pa.Array
) -> np.ndarray:
    return classifiers[view].log_odds(view_matrix(vectors, view))[:, None]


def _generate_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: Mapping[str, Softmax],
    quotas: list[int],
    confidence: float,
) -> dict[str, pa.Table]:
    """Label each view's vectors with the other view's most confident predictions per class."""
    min_margin = math.log(confidence / (1 - confidence))

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for teacher, student in (VIEWS, VIEWS[::-1]):
                log_odds = (
                    _log_odds(classifiers, teacher, batch[teacher]).ravel().round(6)
                )
                for label, margins in enumerate((-log_odds, log_odds)):
                    indices = _select_most_confident(
                        margins, batch[student], min_margin
                    )[: quotas[label]]
                    if len(indices):
                        yield pa.record_batch(
                            {
                                "student": [student] * len(indices),
                                "label": np.full(len(indices), label, np.int32),
                                "vector": batch[student].take(indices),
                                "margin": margins[indices],
                            }
                        )

    candidates = unlabelled.mapInArrow(
        select_candidates, "student string, label int, vector binary, margin double"
    )
    deduplicated = candidates.groupBy("student", "label", "vector").agg(
        F.max("margin").alias("margin")
    )
    group_keys = ["student", "label"]
    max_quota = max(quotas)
    top_candidates = top_k_candidates(
        materialize(deduplicated, "nominees"), group_keys, "margin", max_quota
    )
    ranked = top_k_per_group(
        top_candidates, group_keys, [desc("margin"), "vector"], max_quota
    )
    selected = ranked.filter(col("place") <= lit(quotas)[col("label")]).toArrow()
    selected = selected.sort_by([("label", "ascending"), ("place", "ascending")])
    return {
        view: selected.filter(selected["student"].to_numpy() == view).rename_columns(
            {"vector": view}
        )
        for view in VIEWS
    }


def _select_most_confident(
    margins: np.ndarray, vectors: pa.Array, min_margin: float
) -> np.ndarray:
    """Return indices of rows meeting ``min_margin``, highest first, deduplicated by vector."""
    indices = np.argsort(-margins, kind="stable")[
        : np.count_nonzero(margins >= min_margin)
    ]
    _, first_occurrences = np.unique(
        vectors.take(indices).dictionary_encode().indices, return_index=True
    )
    return indices[first_occurrences]
