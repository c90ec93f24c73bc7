"""Audits for null, duplicate and unknown keys and codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, collect_set, count, expr, lit

from brokerpulse.functions.numbers import COUNT, sum_where
from brokerpulse.operators.joins import all_not_null_sql, fan_out, union_all, anti_join
from brokerpulse.plans.network import SALES_KEY, get_current_brokers, folded
from brokerpulse.sources.inputs import Tables

# The columns that should uniquely identify a row within its month.
FACT_KEYS = {
    "premium_monthly": SALES_KEY,
    "quote_daily": (*SALES_KEY, "issue_date"),
    "renewal_monthly": SALES_KEY,
    "broker_budget": SALES_KEY,
}

# Maps each code column in the document snapshots to the code list it references.
CODE_LISTS = {
    "document_key": "parameter",
    "state_key": "quote_state",
    "supplement_key": "supplement",
}


def audit_keys(tables: Tables) -> DataFrame:
    """Count null-key rows, duplicate keys and unknown-broker rows per fact table and month."""

    def count_rows_per_key(table_name: str, key_cols: tuple[str, ...]) -> DataFrame:
        return (
            folded(tables[table_name].withColumnRenamed("unit", "line"))
            .groupBy("ref_month", *key_cols)
            .agg(
                count("*").alias("copies"),
                expr(all_not_null_sql(key_cols)).alias("whole_key"),
            )
            .withColumn("source_table", lit(table_name))
        )

    key_counts = union_all(
        *[count_rows_per_key(name, cols) for name, cols in FACT_KEYS.items()]
    )
    known_brokers = get_current_brokers(tables["broker_hierarchy"]).withColumn(
        "known", lit(True)
    )
    is_unknown_broker = "broker_id IS NOT NULL AND known IS NULL"
    return (
        key_counts.join(known_brokers, "broker_id", "left")
        .groupBy("source_table", "ref_month")
        .agg(
            F.sum("copies").alias("row_count"),
            sum_where("NOT whole_key", "copies", COUNT).alias("null_key_rows"),
            expr("count_if(whole_key AND copies > 1)").alias("repeated_keys"),
            sum_where(is_unknown_broker, "copies", COUNT).alias("unknown_broker_rows"),
        )
    )


def find_unknown_codes(documents: DataFrame, codes: DataFrame) -> DataFrame:
    """Find values missing from their code list, including nulls, per snapshot and code column."""
    stack_args = ", ".join(
        f"'{col}', '{list_name}', {col}" for col, list_name in CODE_LISTS.items()
    )
    unpivot_expr = (
        f"stack({len(CODE_LISTS)}, {stack_args}) AS (column_name, list_name, code)"
    )
    return (
        documents.selectExpr("snapshot_key", unpivot_expr)
        .groupBy("snapshot_key", "column_name", "list_name", "code")
        .agg(count("*").alias("row_count"))
        .join(codes, ["list_name", "code"], "left_anti")
        .select("snapshot_key", "column_name", "code", "row_count")
    )


def brokers_without_premium(hierarchy: DataFrame, premium: DataFrame) -> DataFrame:
    """Find the months in which each current broker has no premium row.

    ``certain`` is false if the month has null ``broker_id`` rows, which could belong to any broker.
    """
    uncertain_months = (
        premium.filter("broker_id IS NULL").agg(collect_set("ref_month")).scalar()
    )
    expected = fan_out(
        get_current_brokers(hierarchy, "advisor_id"), premium, "ref_month"
    )
    return (
        anti_join(expected, premium, ["broker_id", "ref_month"])
        .select("ref_month", "broker_id", "advisor_id")
        .withColumn("certain", ~array_contains(uncertain_months, F.col("ref_month")))
    )
