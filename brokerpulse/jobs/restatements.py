"""Restate tables after late-arriving data or hierarchy changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from brokerpulse.functions.dates import timestamp_ntz_literal, month_of
from brokerpulse.functions.months import month_end
from brokerpulse.functions.numbers import COUNT, sum_measures
from brokerpulse.operators.joins import union_all
from brokerpulse.plans.hierarchy.history import RESTATED_COLUMNS, restate_premium
from brokerpulse.sources.inputs import Tables
from brokerpulse.sources.tables import StoredTable, TableSpec

QUOTE_MONTH_TOTALS = TableSpec(
    "quote_month_totals",
    {
        "issue_month": "date",
        "broker_id": "bigint",
        "row_count": COUNT,
        "effort_total": COUNT,
    },
    "issue_month",
)
RESTATED_PREMIUM = TableSpec("restated_premium", RESTATED_COLUMNS, "ref_month")


def restate_quote_totals(
    spark: SparkSession,
    tables: Tables,
    output: str,
    loaded_since: datetime | None = None,
    loaded_before: datetime | None = None,
) -> StoredTable:
    """Recompute totals for the issue months with rows loaded since ``loaded_since``.

    Defaults to all months. Rows loaded at or after ``loaded_before`` are excluded. Months are
    recomputed in full rather than incremented, so restatement is idempotent.
    """
    table = StoredTable(spark, output, QUOTE_MONTH_TOTALS)
    quotes = tables["quote_daily"].filter("issue_date IS NOT NULL")
    quotes = quotes.withColumn("issue_month", month_of("issue_date"))
    if loaded_before is not None:
        quotes = quotes.filter(col("loaded_at") < timestamp_ntz_literal(loaded_before))
    if loaded_since is not None:
        months = table.partitions_of(
            quotes.filter(col("loaded_at") >= timestamp_ntz_literal(loaded_since))
        )
        if not months:
            return table
        # The range on the raw date column enables predicate pushdown.
        in_range = col("issue_date").between(min(months), month_end(max(months)))
        quotes = quotes.filter(in_range & col("issue_month").isin(months))
    monthly = quotes.groupBy("issue_month", "broker_id")
    table.replace(
        monthly.agg(count("*").alias("row_count"), *sum_measures(effort_total=COUNT))
    )
    return table


def get_changed_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the monthly totals whose row count increased between two versions of the table."""
    keys = ("issue_month", "broker_id")
    old = before.selectExpr(
        *keys, "row_count AS rows_before", "effort_total AS effort_before"
    )
    new = after.selectExpr(
        *keys, "row_count AS rows_after", "effort_total AS effort_after"
    )
    return (
        union_all(old, new)
        .groupBy(*keys)
        .agg(
            *sum_measures(
                rows_before=COUNT,
                effort_before=COUNT,
                rows_after=COUNT,
                effort_after=COUNT,
            )
        )
        .filter("rows_after > rows_before")
    )


def load_restated_premium(
    spark: SparkSession, tables: Tables, output: str
) -> StoredTable:
    """Write the full premium history restated on the current hierarchy."""
    table = StoredTable(spark, output, RESTATED_PREMIUM)
    table.replace(
        restate_premium(tables["premium_monthly"], tables["broker_hierarchy"])
    )
    return table
