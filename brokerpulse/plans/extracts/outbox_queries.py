"""Extracts of the alert outbox and its audience."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from brokerpulse.defaults import RUN_TIME
from brokerpulse.functions.dates import timestamp_ntz_literal
from brokerpulse.operators.joins import fan_out, anti_join
from brokerpulse.plans.network import filter_active_users
from brokerpulse.sources.inputs import read_table, read_tables


def alert_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Cross join active users with active alerts, flagging users who have a phone number."""
    users_df, rules_df = read_tables(spark, folder, "staff_users", "alert_rules")
    audience_df = filter_active_users(users_df).select(
        "user_id", isnotnull("phone").alias("reachable")
    )
    return fan_out(audience_df, rules_df.filter("active = 1"), "alert_id")


def users_not_alerted_lately(
    spark: SparkSession, folder: str, since: datetime = RUN_TIME - timedelta(days=7)
) -> DataFrame:
    """Return active users with no alerts published from ``since`` onward (default: the last week)."""
    users_df, outbox_df = read_tables(
        spark, folder, "staff_users", "alert_publications"
    )
    recent_df = outbox_df.filter(col("created_at") >= timestamp_ntz_literal(since))
    return anti_join(filter_active_users(users_df), recent_df, ["user_id"]).select(
        "user_id", "user_name"
    )


def latest_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest outbox row, which shows when the alert job last published."""
    outbox_df = read_table(spark, folder, "alert_publications")
    return outbox_df.orderBy(desc("created_at"), desc("publication_id")).limit(1)
