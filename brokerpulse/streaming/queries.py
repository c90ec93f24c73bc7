"""One-off streaming runs: each writes to a new scratch folder and returns the resulting table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from brokerpulse.functions.numbers import COUNT, MONEY, sum_measures
from brokerpulse.sources.inputs import InputFolder
from brokerpulse.sources.scratch import create_scratch_folder
from brokerpulse.streaming import premium, proposals, quotes
from brokerpulse.streaming.feed import Feed


def stream_quote_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate daily quotes into monthly totals per broker, line and sector."""
    return _run_feed(spark, folder, quotes.monthly_totals)


def stream_budget_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute each broker's monthly budget attainment from the premium stream."""
    return _run_feed(spark, folder, premium.budget_attainment)


def stream_inactive_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Build a watch list of well-rated broker groups without quotes, removing any that quote."""
    return _run_feed(spark, folder, quotes.watch_list)


def stream_proposal_status(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally merge rejections into proposals, regardless of arrival order."""
    return _run_feed(spark, folder, proposals.live_status)


def stream_quote_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the quote stream and return totals per load date."""
    return (
        _run_feed(spark, folder, quotes.distinct_quotes)
        .groupBy(col("loaded_at").cast("date").alias("load_date"))
        .agg(
            count("*").alias("rows_kept"),
            *sum_measures(effort_total=COUNT, quote_premium_total=MONEY)
        )
    )


def stream_weekly_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate quotes by advisor and issue week, counting rows over a week late separately."""
    return _run_feed(spark, folder, quotes.weekly_totals)


def stream_quoting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each broker's quotes; a gap of more than two weeks ends a session."""
    return _run_feed(spark, folder, quotes.quoting_spells).drop("dates")


def stream_quote_to_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the quotes that convert to a proposal within 30 days."""
    return _run_feed(spark, folder, proposals.quote_conversions)


def _run_feed(
    spark: SparkSession, folder: str, build_feed: Callable[[InputFolder], Feed]
) -> DataFrame:
    return build_feed(InputFolder(spark, folder)).run(
        create_scratch_folder(spark, "trial")
    )
