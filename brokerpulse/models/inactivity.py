"""Predict the probability that a broker who quoted last month makes no quotes in the next."""

from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brokerpulse.functions.numbers import COUNT, clamped_log1p
from brokerpulse.models import fitting
from brokerpulse.models.panels import (
    LOOKBACK_MONTHS,
    lag_total,
    group_lagged_months,
    months_known,
)

TRAINING_MONTHS = 9

_FEATURES = [
    "last_month",
    "month_before",
    "quarter",
    "usual_level",
    "steadiness",
    "months_known",
]


def examples(quotes: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Build one example per target month and broker who quoted in the preceding month."""
    sum_effort = partial(lag_total, "effort_total", COUNT)
    history_months = months_known("effort_total > 0")
    return (
        group_lagged_months(quotes, {"effort_total": COUNT}, first_month, last_month)
        .agg(
            (sum_effort(0, 0) <= 0).cast("int").alias("went_quiet"),
            clamped_log1p(sum_effort(1, 1)).alias("last_month"),
            clamped_log1p(sum_effort(2, 2)).alias("month_before"),
            clamped_log1p(sum_effort(1, 3)).alias("quarter"),
            clamped_log1p(sum_effort(1, LOOKBACK_MONTHS) / history_months).alias(
                "usual_level"
            ),
            (expr("count_if(lag > 0 AND effort_total > 0)") / history_months).alias(
                "steadiness"
            ),
            history_months.alias("months_known"),
        )
        .filter("last_month > 0")
    )


def fit(training_data: DataFrame) -> PipelineModel:
    encoder = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    return fitting.fit_classifier(training_data, "went_quiet", encoder)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        "broker_id", "went_quiet", fitting.chance().alias("risk")
    )
