"""Management reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brokerpulse.defaults import AS_OF
from brokerpulse.plans.reports import premium, quoting, shortfalls
from brokerpulse.sources.codes import collect_holiday_dates
from brokerpulse.sources.inputs import read_table, read_tables


def channel_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly premium and policies at the four channel levels, with subtotals and shares."""
    return premium.channel_rollup(read_table(spark, input_dir, "premium_monthly"))


def growth_bridge(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down each branch's YTD growth by gained, lost, growing and shrinking brokers."""
    inputs = read_tables(spark, input_dir, "premium_monthly", "broker_hierarchy")
    return premium.growth_bridge(*inputs, as_of)


def broker_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count producing brokers per month, in cohorts defined by their first month with premium."""
    return premium.compute_cohort_retention(
        read_table(spark, input_dir, "premium_monthly")
    )


def motor_life_cross_sell(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each broker group's motor and life premium to find those that sell only one line."""
    inputs = read_tables(spark, input_dir, "premium_monthly", "portfolio_broker")
    return premium.build_cross_sell_report(*inputs, as_of)


def renewal_rate_vs_target(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each branch's monthly renewal rate with its territory's target."""
    inputs = read_tables(
        spark, input_dir, "renewal_monthly", "broker_hierarchy", "code_lists"
    )
    return shortfalls.renewal_rate_vs_target(*inputs)


def largest_gaps_per_branch(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the five brokers with the largest motor budget shortfall per branch and month."""
    inputs = read_tables(
        spark, input_dir, "broker_budget", "premium_monthly", "broker_hierarchy"
    )
    return shortfalls.find_largest_shortfalls(*inputs, as_of)


def sales_funnel_by_advisor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each advisor's monthly sales funnel: quotes, proposals, new policies and premium."""
    return quoting.build_sales_funnel(
        *read_tables(spark, input_dir, "quote_daily", "premium_monthly")
    )


def month_to_date_quotes(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each advisor's month-to-date quotes with the previous month, by business day."""
    quotes, codes = read_tables(spark, input_dir, "quote_daily", "code_lists")
    return quoting.month_to_date_quotes(quotes, collect_holiday_dates(codes), as_of)


def alert_reactivation(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count inactive broker groups that resume quoting the next month, and advisor alert days."""
    inputs = read_tables(
        spark, input_dir, "quote_daily", "alert_publications", "staff_users"
    )
    return quoting.build_reactivation_report(*inputs, as_of)
