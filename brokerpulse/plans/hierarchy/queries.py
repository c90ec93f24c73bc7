"""Hierarchy history queries. See ``jobs.queries`` for premium restated on the current hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from brokerpulse.plans.hierarchy import families, history
from brokerpulse.sources.inputs import read_table, read_tables


def get_hierarchy_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals in which a broker kept the same root, advisor, branch and territory."""
    return history.build_hierarchy_intervals(
        read_table(spark, folder, "hierarchy_history")
    )


def get_quotes_by_branch_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly quotes by each broker's branch and territory as of the issue month."""
    quotes, snapshots = read_tables(spark, folder, "quote_daily", "hierarchy_history")
    return history.aggregate_quotes_by_branch_as_of(quotes, snapshots)


def get_broker_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group brokers into families connected by any root they have ever shared."""
    snapshots, current_hierarchy = read_tables(
        spark, folder, "hierarchy_history", "broker_hierarchy"
    )
    return families.build_broker_families(snapshots, current_hierarchy)
