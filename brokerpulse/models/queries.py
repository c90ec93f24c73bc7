"""Entry points that train each model on the input tables and apply it.

Persisted models are written to ``output``, or to a scratch folder if it is not set.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brokerpulse.defaults import AS_OF
from brokerpulse.functions.months import month_start
from brokerpulse.models import (
    conversion_rates,
    fitting,
    forecast,
    inactivity,
    ratings,
    rejection,
    segments,
    unusual_days,
)
from brokerpulse.sources.codes import collect_holiday_dates
from brokerpulse.sources.inputs import read_table, read_tables
from brokerpulse.sources.scratch import materialize, create_scratch_folder

# Number of latest snapshots whose proposals are held out from training and scored.
SCORED_SNAPSHOTS = 3


def premium_forecast(
    spark: SparkSession, folder: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Return each broker's premium in the last closed month and its forecast from earlier months."""
    month = month_start(as_of, -1)
    inputs = read_tables(spark, folder, "premium_monthly", "quote_daily")
    first_month = month_start(month, -forecast.TRAINING_MONTHS)
    examples = materialize(forecast.examples(*inputs, first_month, month), "examples")
    is_holdout = col("target_month") == month
    model = _save_and_reload(
        spark, forecast.fit(examples.filter(~is_holdout)), output, "premium_forecast"
    )
    return forecast.score(model, examples.filter(is_holdout))


def inactivity_risk(
    spark: SparkSession, folder: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Return each quoting broker's inactivity risk and actual outcome for the last closed month."""
    month = month_start(as_of, -1)
    quotes = read_table(spark, folder, "quote_daily")
    first_month = month_start(month, -inactivity.TRAINING_MONTHS)
    examples = materialize(inactivity.examples(quotes, first_month, month), "examples")
    is_holdout = col("target_month") == month
    model = _save_and_reload(
        spark, inactivity.fit(examples.filter(~is_holdout)), output, "inactivity_risk"
    )
    return inactivity.score(model, examples.filter(is_holdout))


def rejection_risk(
    spark: SparkSession, folder: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Return each recent proposal's first-month rejection risk and actual outcome."""
    inputs = read_tables(
        spark, folder, "proposal_fact", "code_lists", "broker_hierarchy"
    )
    examples = materialize(rejection.examples(*inputs), "examples")
    is_holdout = col("first_snapshot") >= int(
        f"{month_start(as_of, 1 - SCORED_SNAPSHOTS):%Y%m%d}"
    )
    model = _save_and_reload(
        spark, rejection.fit(examples.filter(~is_holdout)), output, "rejection_risk"
    )
    return rejection.score(model, examples.filter(is_holdout))


def broker_rating_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each broker's probability of a good rating, so unrated ones can be monitored too."""
    inputs = read_tables(
        spark, folder, "broker_hierarchy", "premium_monthly", "quote_daily"
    )
    return ratings.estimate_ratings(*inputs)


def smoothed_conversion_rates(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate conversion rates for the last closed month from broker and peer history."""
    quotes = read_table(spark, folder, "quote_daily")
    return conversion_rates.estimate_smoothed_rates(quotes, month_start(as_of, -1))


def broker_segments(
    spark: SparkSession, folder: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Assign brokers to six segments by premium, policies and quoting activity."""
    inputs = read_tables(spark, folder, "premium_monthly", "quote_daily")
    profiles = materialize(segments.build_broker_profiles(*inputs, as_of), "profiles")
    segmented = segments.assign_segments(profiles)
    segments.store_segment_means(
        segmented, output or create_scratch_folder(spark, "models"), as_of
    )
    return segmented


def unusual_quoting_days(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect anomalous quoting days per broker, such as feed faults or bursts of automated quotes."""
    quotes, codes = read_tables(spark, folder, "quote_daily", "code_lists")
    return unusual_days.detect_unusual_days(quotes, collect_holiday_dates(codes), as_of)


def _save_and_reload(
    spark: SparkSession, model: PipelineModel, output: str | None, name: str
) -> PipelineModel:
    """Save and reload the model so that scoring uses the persisted version."""
    return PipelineModel.load(
        fitting.store(model, output or create_scratch_folder(spark, "models"), name)
    )
