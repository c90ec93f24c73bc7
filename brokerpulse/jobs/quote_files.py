"""Load quote extracts from delimited files and quarantine rows that fail validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, length, lit, when

from brokerpulse.functions.numbers import COUNT, MONEY, sum_measures
from brokerpulse.operators.joins import all_not_null_sql
from brokerpulse.plans.network import SALES_KEY
from brokerpulse.sources.delimited import CORRUPT_RECORD_COLUMN, stream_delimited
from brokerpulse.sources.schemas import INPUT_SCHEMAS, columns_of_type
from brokerpulse.sources.tables import CommitMarkers, StoredTable, TableSpec
from brokerpulse.streaming.feed import Feed

ACCEPTED = "accepted"

ACCEPTED_QUOTES = TableSpec(
    "accepted_quotes", INPUT_SCHEMAS["quote_daily"], "ref_month"
)
QUARANTINED_QUOTES = TableSpec(
    "quarantined_quotes",
    {
        **INPUT_SCHEMAS["quote_daily"],
        **columns_of_type("string", "outcome", CORRUPT_RECORD_COLUMN),
    },
    "year(ref_month)",
)


def load_quote_files(
    spark: SparkSession, extracts_path: str, output: str, line_sep: str = "\n"
) -> DataFrame:
    """Incrementally load new files from ``extracts_path`` and summarize all stored rows.

    Uses a streaming file source because it tracks processed files; the stream stops once all are
    consumed. Rejected rows are split off in the same pass that writes the valid rows.
    """
    is_rejected = col("outcome") != ACCEPTED

    def write_accepted(
        table: StoredTable, df: DataFrame, markers: CommitMarkers
    ) -> DataFrame:
        return table.append_unless(df, is_rejected, markers)

    def write_quarantined(
        table: StoredTable, df: DataFrame, markers: CommitMarkers
    ) -> None:
        table.append(df.filter(is_rejected), markers)

    records = stream_delimited(spark, extracts_path, ACCEPTED_QUOTES.columns, line_sep)
    sinks = [(ACCEPTED_QUOTES, write_accepted), (QUARANTINED_QUOTES, write_quarantined)]
    Feed(records.withColumn("outcome", _validation_outcome()), sinks).run(output)
    return _summarize_load(spark, output)


def _validation_outcome() -> Column:
    return (
        when(isnotnull(CORRUPT_RECORD_COLUMN), "malformed")
        .when(~expr(all_not_null_sql(SALES_KEY)), "no_key")
        .when(expr("issue_date IS NULL OR issue_date > date(loaded_at)"), "bad_date")
        .when(expr("quotes_refused + quotes_net <> quotes_total"), "bad_total")
        .otherwise(ACCEPTED)
    )


def _summarize_load(spark: SparkSession, output: str) -> DataFrame:
    """Return control totals per month and outcome. Total name length checks text integrity."""
    accepted = StoredTable(spark, output, ACCEPTED_QUOTES).read()
    quarantined = StoredTable(spark, output, QUARANTINED_QUOTES).read()
    return (
        accepted.withColumn("outcome", lit(ACCEPTED))
        .unionByName(quarantined.drop(CORRUPT_RECORD_COLUMN))
        .withColumn("name_chars", length("broker_name"))
        .groupBy("ref_month", "outcome")
        .agg(
            count("*").alias("row_count"),
            *sum_measures(quote_premium_total=MONEY, name_chars=COUNT)
        )
    )
