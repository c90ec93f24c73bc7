"""Load the portfolio scorecard."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, last_day, lit

from brokerpulse.functions.months import month_start, yesterday
from brokerpulse.plans.portfolio.scorecard import SCORECARD_COLUMNS, build_scorecard
from brokerpulse.sources.inputs import Tables
from brokerpulse.sources.tables import StoredTable, TableSpec

PORTFOLIO_ROOT = TableSpec(
    "portfolio_root", SCORECARD_COLUMNS, "ref_month", audited=True
)


def load_scorecard(
    spark: SparkSession, tables: Tables, output: str, as_of: date | None = None
) -> StoredTable:
    """Overwrite the month of ``as_of`` (default: yesterday), even if it has no input rows.

    Deleted and inserted row counts are logged and recorded in the table's ``audit``.
    """
    as_of = as_of or yesterday()
    month = month_start(as_of)
    portfolio = tables["portfolio_broker"].filter(col("ref_month") == month)
    table = StoredTable(spark, output, PORTFOLIO_ROOT)
    table.replace(build_scorecard(portfolio, lit(as_of)), [month])
    return table


def load_scorecard_history(
    spark: SparkSession, tables: Tables, output: str
) -> StoredTable:
    """Overwrite every month present in the input, each as of its last day, in a single load."""
    table = StoredTable(spark, output, PORTFOLIO_ROOT)
    table.replace(build_scorecard(tables["portfolio_broker"], last_day("ref_month")))
    return table
