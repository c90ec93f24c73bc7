"""Forecast each broker's premium one month ahead.

The forecast is a learned linear combination of last month, the last quarter and the broker's
baseline, which gets more weight if the broker is still quoting. No monetary amount is hard-coded,
so the coefficients are the same in any currency. The model targets a typical month and does not
predict one-off spikes, so summing forecasts over many brokers underestimates their expected total.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from brokerpulse.functions.numbers import COUNT, MONEY
from brokerpulse.models import fitting
from brokerpulse.models.panels import (
    LOOKBACK_MONTHS,
    lag_total,
    group_lagged_months,
    months_known,
)
from brokerpulse.operators.joins import union_all

TRAINING_MONTHS = 6

_FEATURES = ["month_level", "quarter_level", "usual_level", "quoting_level"]


def examples(
    premium: DataFrame, quotes: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build one example per target month and broker with premium rows in the preceding year."""
    premium_rows = premium.selectExpr(
        "broker_id", "ref_month", "premium_total", "1 AS premium_rows"
    )
    quote_rows = quotes.select("broker_id", "ref_month", "effort_total")
    measures = {"premium_total": MONEY, "premium_rows": COUNT, "effort_total": COUNT}
    still_quoting = lag_total("effort_total", COUNT, 1, 1) > 0
    return (
        group_lagged_months(
            union_all(premium_rows, quote_rows), measures, first_month, last_month
        )
        .agg(
            _premium_in(1, 1).alias("last_month"),
            _premium_in(0, 0).alias("actual"),
            _premium_in(1, 1).cast("double").alias("month_level"),
            _trimmed_mean_premium(3).alias("quarter_level"),
            _trimmed_mean_premium(LOOKBACK_MONTHS).alias("usual_level"),
            still_quoting.alias("still_quoting"),
        )
        .withColumn("quoting_level", expr("if(still_quoting, usual_level, 0)"))
        .filter("usual_level IS NOT NULL")
    )


def fit(training_data: DataFrame) -> PipelineModel:
    """Fit a Huber regression on features and labels normalized by broker size.

    An outlier month has no more influence than any other large residual. A broker's weight grows
    with its size but saturates above the network median, so large brokers do not dominate the fit.
    """
    with_size = training_data.withColumn("size", sum(map(F.abs, _FEATURES))).filter(
        "size > 0"
    )
    (median_size,) = with_size.approxQuantile("size", [0.5], 1e-5) or [1.0]
    normalized = with_size.select(
        *[(col(name) / col("size")).alias(name) for name in _FEATURES],
        (col("actual") / col("size")).alias(fitting.LABEL),
        (col("size") / (col("size") + median_size)).alias(fitting.WEIGHT),
    )
    regression = LinearRegression(
        weightCol=fitting.WEIGHT,
        fitIntercept=False,
        loss="huber",
        regParam=1e-3,
        tol=1e-9,
    )
    return fitting.fit(
        normalized,
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        regression,
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    forecast = greatest(F.round("prediction", 2), lit(0.0)).alias("forecast")
    return model.transform(df).select("broker_id", "last_month", "actual", forecast)


def _premium_in(min_lag: int, max_lag: int) -> Column:
    return lag_total("premium_total", MONEY, min_lag, max_lag)


def _trimmed_mean_premium(months: int) -> Column:
    """Return the mean premium over up to ``months`` recent months, or null if there is no history.

    With more than one month, the highest is excluded because a one-off spike won't recur.
    """
    history_months = months_known("premium_rows > 0").cast("double")
    n_months = when(history_months > months, months).otherwise(history_months)
    peak = expr(
        f"greatest(max(premium_total) FILTER (WHERE lag BETWEEN 1 AND {months}), 0)"
    )
    total = _premium_in(1, months)
    return when(n_months > 1, (total - peak) / (n_months - 1)).otherwise(
        total / n_months
    )
