"""Budget and workload planning queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brokerpulse.defaults import AS_OF
from brokerpulse.plans.planning import books, budgets
from brokerpulse.sources.inputs import read_tables


def budget_reallocation(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Reallocate each branch's monthly motor budget by broker premium, with a per-broker cap."""
    inputs = read_tables(
        spark, folder, "broker_budget", "premium_monthly", "broker_hierarchy"
    )
    return budgets.reallocate_budget(*inputs, as_of)


def budget_phasing(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Phase each broker's yearly motor budget by its seasonality, preserving monthly totals."""
    inputs = read_tables(spark, folder, "broker_budget", "premium_monthly")
    return budgets.phase_budget(*inputs, as_of)


def advisor_book_rebalance(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Propose a small set of broker group moves that balances advisor workloads in each branch."""
    inputs = read_tables(
        spark, folder, "broker_hierarchy", "quote_daily", "staff_users"
    )
    return books.rebalance_books(*inputs, as_of)
