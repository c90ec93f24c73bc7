"""Alert scheduling: due dates and pending recipients."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, col, lit

from brokerpulse.functions.dates import (
    timestamp_at_minute,
    is_business_day,
    timestamp_ntz_literal,
)
from brokerpulse.functions.text import first_name, deterministic_id
from brokerpulse.operators.joins import fan_out, anti_join
from brokerpulse.plans.network import filter_active_users

# The schedule type that matches every business day.
DAILY = 1


def due_alerts(
    rules: DataFrame, holidays: Collection[date], start_date: date, end_date: date
) -> DataFrame:
    """Return one row per business day in the range and active alert scheduled for that day.

    The deadline is the earliest among the matching schedules. Alerts that fall on non-business
    days are skipped, not rescheduled.
    """
    schedule_predicate = (
        f"s.period_type = {DAILY}"
        " OR s.weekday = dayofweek(run_date)"
        " OR s.day_of_month = dayofmonth(run_date)"
    )
    due_at = timestamp_at_minute(col("run_date"), array_min("matching.deadline_minute"))
    return (
        rules.filter("active = 1")
        .selectExpr(
            "*",
            f"explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS run_date",
        )
        .filter(is_business_day("run_date", holidays))
        .selectExpr("*", f"filter(schedules, s -> {schedule_predicate}) AS matching")
        .filter("size(matching) > 0")
        .select("run_date", "alert_id", due_at.alias("due_at"), "title", "template")
    )


def pending_recipients(
    due: DataFrame, users: DataFrame, outbox: DataFrame, run_date: date
) -> DataFrame:
    """Pair each ``due`` alert with the active users who have a phone and have not yet received it.

    An alert counts as received if the user has a publication for it due on or after ``run_date``,
    or if the publication for ``run_date`` already exists, even without a deadline.
    """
    midnight = timestamp_ntz_literal(datetime.combine(run_date, datetime.min.time()))
    published_today = (col("created_at") >= midnight) & (
        col("publication_id") == _publication_id(run_date)
    )
    already_published = outbox.filter((col("due_at") >= midnight) | published_today)
    reachable_users = filter_active_users(users).filter("phone IS NOT NULL")
    pending = anti_join(
        fan_out(reachable_users, due, "alert_id"),
        already_published,
        ["alert_id", "user_id"],
    )
    name = first_name("user_name").alias("first_name")
    return pending.select("alert_id", "user_id", "tax_id", name)


def pending_publications(
    due: DataFrame, users: DataFrame, outbox: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the run's new outbox rows, with each recipient's ``tax_id`` and ``first_name``."""
    run_date = run_time.date()
    return (
        pending_recipients(due, users, outbox, run_date)
        .join(due, "alert_id")
        .select(
            _publication_id(run_date).alias("publication_id"),
            "alert_id",
            "user_id",
            "title",
            "template",
            timestamp_ntz_literal(run_time).alias("created_at"),
            "due_at",
            lit(1).alias("active"),
            "tax_id",
            "first_name",
        )
    )


def _publication_id(run_date: date) -> Column:
    return deterministic_id(col("alert_id"), col("user_id"), lit(run_date))
