"""Hierarchy changes and their effect on fact attribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lag, lead, lit, struct

from brokerpulse.functions.dates import month_of
from brokerpulse.functions.numbers import COUNT, MONEY, sum_measures
from brokerpulse.operators.joins import join_lookup_salted
from brokerpulse.operators.ranking import greatest_per_key
from brokerpulse.operators.timelines import join_as_of, number_runs
from brokerpulse.plans.network import get_current_brokers
from brokerpulse.sources.schemas import INPUT_SCHEMAS, ORG

POSITION_COLUMNS = ("root_id", "advisor_id", "branch_id", "territory_id")
RESTATED_COLUMNS = {
    **INPUT_SCHEMAS["premium_monthly"],
    "old_branch_id": "bigint",
    "broker_known": "boolean",
}


def build_hierarchy_intervals(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 intervals of broker positions. Missing months don't close an interval."""
    snapshots = greatest_per_key(history, ["broker_id", "ref_month"], POSITION_COLUMNS)
    broker_window = Window.partitionBy("broker_id").orderBy("ref_month")
    position = struct(*POSITION_COLUMNS)
    next_start = lead("valid_from").over(
        Window.partitionBy("broker_id").orderBy("valid_from")
    )
    return (
        number_runs(
            snapshots, broker_window, position == lag(position).over(broker_window)
        )
        .groupBy("broker_id", "run_no", *POSITION_COLUMNS)
        .agg(
            F.min("ref_month").alias("valid_from"),
            expr("int(count(*)) AS snapshot_count"),
        )
        .withColumn("valid_to", next_start)
        .select(
            "broker_id", "valid_from", "valid_to", *POSITION_COLUMNS, "snapshot_count"
        )
    )


def aggregate_quotes_by_branch_as_of(
    quotes: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate monthly quotes by the broker's branch and territory as of the issue month.

    Snapshots are monthly, so quotes are pre-aggregated by broker and month before the as-of join.
    """
    measures = {"row_count": COUNT, "quotes_total": COUNT, "quote_premium_total": MONEY}
    monthly_quotes = (
        quotes.withColumn("row_count", lit(1))
        .groupBy("broker_id", month_of("issue_date").alias("issue_month"))
        .agg(*sum_measures(**measures))
    )
    snapshots = greatest_per_key(
        history.withColumnRenamed("ref_month", "issue_month"),
        ["broker_id", "issue_month"],
        ["branch_id", "territory_id"],
    )
    return (
        join_as_of(monthly_quotes, snapshots, ["broker_id"], "issue_month")
        .groupBy("issue_month", "territory_id", "branch_id")
        .agg(*sum_measures(**measures))
    )


def restate_premium(premium: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Restate premium on the current hierarchy. Unmatched rows keep their original values."""
    current_brokers = get_current_brokers(hierarchy, *ORG).select(
        "broker_id", struct(*ORG).alias("today")
    )
    org_columns = {
        name: expr(f"if(today IS NULL, {name}, today.{name})") for name in ORG
    }
    audit_columns = {
        "old_branch_id": col("branch_id"),
        "broker_known": isnotnull("today"),
    }
    joined = join_lookup_salted(premium, current_brokers, "broker_id")
    return joined.withColumns(org_columns | audit_columns).selectExpr(*RESTATED_COLUMNS)


def summarize_branch_moves(restated: DataFrame) -> DataFrame:
    """Summarize restated row counts and premium by month, old branch and new branch."""
    return restated.groupBy(
        "ref_month",
        "old_branch_id",
        col("branch_id").alias("new_branch_id"),
        "broker_known",
    ).agg(count("*").alias("row_count"), *sum_measures(premium_total=MONEY))
