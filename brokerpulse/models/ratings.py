"""Estimate a broker's probability of a good rating from its sales activity alone."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, pmod, xxhash64

from brokerpulse.functions.numbers import COUNT, MONEY, clamped_log1p, sums
from brokerpulse.models import fitting
from brokerpulse.operators.joins import union_all
from brokerpulse.plans.network import get_current_brokers, is_well_rated
from brokerpulse.sources.scratch import materialize

_MEASURES = {"premium_total": MONEY, "effort_total": COUNT, "proposals_total": COUNT}
_FEATURES = [f"{name}_{stat}" for name in _MEASURES for stat in ("level", "months")]


def estimate_ratings(
    hierarchy: DataFrame, premium: DataFrame, quotes: DataFrame, n_folds: int = 3
) -> DataFrame:
    """Compute an out-of-fold score for every current broker, rated or not.

    Brokers are split into folds by id, and each fold is scored by a model fitted on the others, so
    a broker's own rating never leaks into its score.
    """
    brokers = materialize(
        get_current_brokers(hierarchy, is_well_rated().cast("int").alias("well_rated"))
        .join(_build_activity_features(premium, quotes), "broker_id", "left")
        .withColumns({name: clamped_log1p(name) for name in _FEATURES}),
        "brokers",
    )
    encoder = VectorAssembler(inputCols=_FEATURES, outputCol="features")

    def score_fold(fold: int) -> DataFrame:
        is_holdout = pmod(xxhash64("broker_id"), n_folds) == fold
        training_data = brokers.filter(~is_holdout & isnotnull("well_rated"))
        model = fitting.fit_classifier(training_data, "well_rated", encoder)
        score = fitting.build_probability_column(model).alias("score")
        return brokers.filter(is_holdout).select("broker_id", "well_rated", score)

    return union_all(*map(score_fold, range(n_folds)))


def _build_activity_features(premium: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each broker and measure, count the active months and average the measure over them."""
    feature_exprs = [
        expr(f"{agg_func}({name}) FILTER (WHERE {name} > 0) AS {name}_{stat}")
        for name in _MEASURES
        for stat, agg_func in (("level", "avg"), ("months", "count"))
    ]
    return (
        union_all(premium, quotes)
        .groupBy("broker_id", "ref_month")
        .agg(*sums(_MEASURES))
        .groupBy("broker_id")
        .agg(*feature_exprs)
    )
