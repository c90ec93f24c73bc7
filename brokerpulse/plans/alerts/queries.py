"""Queries for each stage of the alert job at a given run time. See ``jobs.queries`` for the job."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from brokerpulse.defaults import RUN_TIME
from brokerpulse.functions.dates import month_of
from brokerpulse.plans.alerts import activity, messages, schedule
from brokerpulse.plans.alerts.activity import get_data_date
from brokerpulse.sources.codes import collect_holiday_dates
from brokerpulse.sources.inputs import InputFolder, read_table, read_tables
from brokerpulse.sources.schemas import INPUT_SCHEMAS

DATA_DATE = get_data_date(RUN_TIME)


def due_alerts(
    spark: SparkSession, folder: str, year: int = RUN_TIME.year
) -> DataFrame:
    """Return the business days in ``year`` on which each alert is due, with its send deadline."""
    due = _load_due_alerts(spark, folder, date(year, 1, 1), date(year, 12, 31))
    return due.select("run_date", "alert_id", "due_at")


def pending_recipients(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the reachable users who have not yet received each alert due on the run date."""
    users, outbox = read_tables(spark, folder, "staff_users", "alert_publications")
    run_date = run_time.date()
    return schedule.pending_recipients(
        _load_due_alerts(spark, folder, run_date, run_date), users, outbox, run_date
    )


def pending_publications(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the alerts due on the run date, fanned out to their pending recipients."""
    return _pending(spark, folder, run_time).drop("publication_id")


def new_outbox_rows(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the pending publications in the outbox schema, including their ids."""
    return _pending(spark, folder, run_time).select(
        *INPUT_SCHEMAS["alert_publications"]
    )


def publication_variables(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each pending publication's template variables, as configured by its alert's rules."""
    tables = InputFolder(spark, folder)
    briefings = messages.advisor_briefings(tables, get_data_date(run_time))
    pending = _pending(spark, folder, run_time)
    variables = messages.publication_variables(
        pending, tables["alert_rules"], briefings, run_time
    )
    return variables.drop("publication_id")


def eligible_brokers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the well-rated brokers whose advisor is an active user. Only these are monitored."""
    return activity.eligible_brokers(
        *read_tables(spark, folder, "broker_hierarchy", "staff_users")
    )


def quote_history(
    spark: SparkSession, folder: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Return the eligible brokers' daily quote counts for the last 12 months."""
    quotes = read_table(spark, folder, "quote_daily")
    return activity.quote_history(quotes, eligible_brokers(spark, folder), data_date)


def inactive_roots(
    spark: SparkSession, folder: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Return the eligible broker groups, per advisor, whose current-month quote total is zero."""
    return activity.inactive_roots(quote_history(spark, folder, data_date), data_date)


def previous_month_quotes(
    spark: SparkSession, folder: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Return each eligible broker group's quote total for the previous month."""
    return activity.previous_month_quotes(
        quote_history(spark, folder, data_date), data_date
    )


def peak_quote_month(
    spark: SparkSession, folder: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Return each eligible broker group's peak month of the last 12 and previous-month quotes."""
    quotes = read_table(spark, folder, "quote_daily")
    quotes_by_month = quotes.withColumn("issue_date", month_of("issue_date"))
    history = activity.quote_history(
        quotes_by_month, eligible_brokers(spark, folder), data_date
    )
    return activity.peak_months(history, data_date)


def observed_business_days(
    spark: SparkSession, folder: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Count the weekdays in the current month on which eligible brokers have quote rows."""
    return activity.observed_weekdays(
        quote_history(spark, folder, data_date), data_date
    )


def like_for_like_average(
    spark: SparkSession, folder: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Average each group's quotes over as many weekdays per month as observed month to date."""
    history = quote_history(spark, folder, data_date)
    return activity.like_for_like_average(
        history, activity.observed_weekdays(history, data_date)
    )


def inactive_root_summary(
    spark: SparkSession, folder: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Return each inactive broker group's daily average, peak month and previous-month quotes."""
    quotes = read_table(spark, folder, "quote_daily")
    eligible = eligible_brokers(spark, folder)
    month_history = activity.materialize_current_month(quotes, eligible, data_date)
    return activity.inactive_summary(quotes, eligible, month_history, data_date)


def alert_digest(
    spark: SparkSession, folder: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Build each advisor's digest, listing up to five inactive broker groups."""
    return messages.alert_digest(
        inactive_root_summary(spark, folder, data_date), data_date
    )


def advisor_coverage(
    spark: SparkSession, folder: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Count each advisor's well-rated broker groups that appear in the current month's quotes."""
    history = quote_history(spark, folder, data_date)
    return activity.advisor_coverage(
        history, eligible_brokers(spark, folder), data_date
    )


def silent_roots(
    spark: SparkSession, folder: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Return well-rated broker groups with no quote counts this month, which the alert misses."""
    quotes = read_table(spark, folder, "quote_daily")
    return activity.roots_without_quotes(
        quotes, eligible_brokers(spark, folder), data_date
    )


def _load_due_alerts(
    spark: SparkSession, folder: str, start_date: date, end_date: date
) -> DataFrame:
    rules, codes = read_tables(spark, folder, "alert_rules", "code_lists")
    return schedule.due_alerts(
        rules, collect_holiday_dates(codes), start_date, end_date
    )


def _pending(spark: SparkSession, folder: str, run_time: datetime) -> DataFrame:
    users, outbox = read_tables(spark, folder, "staff_users", "alert_publications")
    due = _load_due_alerts(spark, folder, run_time.date(), run_time.date())
    return schedule.pending_publications(due, users, outbox, run_time)
