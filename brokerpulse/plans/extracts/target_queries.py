"""Budget and renewal extract queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, year

from brokerpulse.defaults import AS_OF
from brokerpulse.functions.months import year_start
from brokerpulse.functions.numbers import COUNT, MONEY, ratio_if_positive, sum_measures
from brokerpulse.functions.text import normalize_label
from brokerpulse.operators.joins import semi_join, anti_join
from brokerpulse.operators.periods import comparison_spans
from brokerpulse.operators.ranking import greatest_per_key
from brokerpulse.operators.timelines import join_as_of
from brokerpulse.plans.hierarchy.history import POSITION_COLUMNS
from brokerpulse.plans.network import (
    SALES_KEY,
    get_current_brokers,
    folded,
    month_range_predicate,
    filter_motor_budget,
)
from brokerpulse.sources.codes import get_channels
from brokerpulse.sources.inputs import read_table, read_tables

_RENEWAL_COUNTS = {"expected": COUNT, "renewed": COUNT}


def get_normalized_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Return all budget rows with normalized unit and sector labels."""
    budget = read_table(spark, folder, "broker_budget")
    return budget.withColumns(
        {"unit": normalize_label("unit"), "sector": normalize_label("sector")}
    )


def get_ytd_budget(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return motor budget rows for the year's closed months, or January if none has closed."""
    ytd_span = comparison_spans(as_of)["ytd"]
    budget = filter_motor_budget(read_table(spark, folder, "broker_budget"))
    return budget.filter(month_range_predicate(ytd_span.first, ytd_span.last))


def get_current_broker_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly budget per unit for brokers in the current hierarchy."""
    hierarchy = read_table(spark, folder, "broker_hierarchy")
    return semi_join(_aggregate_yearly_budget(spark, folder), hierarchy, ["broker_id"])


def get_orphaned_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly budget per unit with no matching broker in the current hierarchy."""
    hierarchy = read_table(spark, folder, "broker_hierarchy")
    return anti_join(_aggregate_yearly_budget(spark, folder), hierarchy, ["broker_id"])


def get_ytd_renewals(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return renewal rows from January through the as-of month."""
    return _read_renewals(spark, folder).filter(
        month_range_predicate(year_start(as_of), as_of)
    )


def compute_renewal_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each row's value at risk as unrenewed policies times the rounded average premium."""
    return (
        _read_renewals(spark, folder)
        .select(
            "ref_month",
            *SALES_KEY,
            expr("expected - renewed").alias("outstanding"),
            ratio_if_positive("expected_premium", "expected", 2).alias("avg_premium"),
        )
        .withColumn("value_at_risk", expr("outstanding * avg_premium").cast(MONEY))
    )


def get_renewals_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly renewals by the top-level channel of each broker's current agreement."""
    hierarchy, codes = read_tables(spark, folder, "broker_hierarchy", "code_lists")
    return (
        _aggregate_broker_renewals(spark, folder)
        .join(get_current_brokers(hierarchy, "agreement_id"), "broker_id", "left")
        .join(get_channels(codes), "agreement_id", "left")
        .groupBy("ref_month", "channel1_id", "channel1_name")
        .agg(*sum_measures(**_RENEWAL_COUNTS))
    )


def get_renewals_by_advisor_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly renewals by each broker's advisor as of that month."""
    history = read_table(spark, folder, "hierarchy_history")
    snapshots = greatest_per_key(history, ["broker_id", "ref_month"], POSITION_COLUMNS)
    return (
        join_as_of(
            _aggregate_broker_renewals(spark, folder),
            snapshots,
            ["broker_id"],
            "ref_month",
        )
        .groupBy("ref_month", "advisor_id")
        .agg(*sum_measures(**_RENEWAL_COUNTS))
    )


def _read_renewals(spark: SparkSession, folder: str) -> DataFrame:
    return folded(read_table(spark, folder, "renewal_monthly"))


def _aggregate_broker_renewals(spark: SparkSession, folder: str) -> DataFrame:
    by_broker_month = _read_renewals(spark, folder).groupBy("broker_id", "ref_month")
    return by_broker_month.agg(*sum_measures(**_RENEWAL_COUNTS))


def _aggregate_yearly_budget(spark: SparkSession, folder: str) -> DataFrame:
    return (
        get_normalized_budget(spark, folder)
        .groupBy("broker_id", year("ref_month").alias("year"), "unit")
        .agg(*sum_measures(budget=MONEY))
    )
