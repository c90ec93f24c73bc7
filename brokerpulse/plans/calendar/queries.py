"""Calendar queries for every quote issue date and every month with premium."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brokerpulse.functions.dates import is_business_day
from brokerpulse.plans.calendar import context
from brokerpulse.plans.calendar.comparisons import comparison_totals
from brokerpulse.sources.codes import collect_holiday_dates
from brokerpulse.sources.inputs import read_table


def period_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return period boundaries, date keys and business-day counts for each as-of date."""
    return context.with_period_context(
        _issue_dates(spark, folder), _holidays(spark, folder)
    )


def comparison_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return premium per branch for each month's six comparison periods."""
    premium_df = read_table(spark, folder, "premium_monthly")
    return comparison_totals(premium_df, "branch_id", "premium_total")


def business_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count elapsed, remaining and total business days in the month of each as-of date."""
    day_counts = context.business_days("as_of", _holidays(spark, folder))
    return _issue_dates(spark, folder).withColumns(day_counts)


def business_days_no_monday(spark: SparkSession, folder: str) -> DataFrame:
    """Count elapsed and remaining non-Monday business days in the month of each as-of date."""
    day_counts = context.count_tuesdays_to_fridays("as_of", _holidays(spark, folder))
    return _issue_dates(spark, folder).withColumns(day_counts)


def weekend_monday_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count elapsed and remaining weekend days and Mondays in the month of each as-of date."""
    return _issue_dates(spark, folder).withColumns(
        context.count_saturdays_to_mondays("as_of")
    )


def working_day_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each as-of date is a business day."""
    is_working_day = is_business_day("as_of", _holidays(spark, folder))
    return _issue_dates(spark, folder).withColumn("is_working_day", is_working_day)


def _issue_dates(spark: SparkSession, folder: str) -> DataFrame:
    quotes_df = read_table(spark, folder, "quote_daily")
    return (
        quotes_df.filter("issue_date IS NOT NULL")
        .selectExpr("issue_date AS as_of")
        .distinct()
    )


def _holidays(spark: SparkSession, folder: str) -> list[date]:
    return collect_holiday_dates(read_table(spark, folder, "code_lists"))
