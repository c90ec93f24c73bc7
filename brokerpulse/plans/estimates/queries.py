"""Approximate queries on the quote feed. See ``jobs.queries`` for stored proposal sketch queries."""

from pyspark.sql import DataFrame, SparkSession

from brokerpulse.plans.estimates import volumes
from brokerpulse.sources.inputs import read_table


def approx_quoting_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of quoting broker groups and brokers per month and sector."""
    return volumes.estimate_quoting_roots(read_table(spark, folder, "quote_daily"))


def approx_quote_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of premium per quote, by month and sector."""
    return volumes.estimate_ticket_quantiles(read_table(spark, folder, "quote_daily"))


def approx_heavy_quoters(spark: SparkSession, folder: str) -> DataFrame:
    """Return brokers that account for at least 0.2% of a month's quote rows."""
    return volumes.find_heavy_quoters(read_table(spark, folder, "quote_daily"))
