"""SQL's UPDATE, MERGE and DELETE-then-INSERT as DataFrame transformations.

Null keys never match, and the source must have at most one row per key unless the function
documents otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    raise_error,
    struct,
    when,
)

from brokerpulse.operators.joins import all_not_null_sql, join_lookup, anti_join

# The action that a merge records for each output row.
UNTOUCHED = "untouched"
PROTECTED = "protected"
UPDATED = "updated"
INSERTED = "inserted"


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update the rows matching ``condition``. All values are evaluated against the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matched rows with the source's non-key values, including nulls."""
    return _assign_from_source(target, source, keys, "_source IS NOT NULL")


def overwrite_from(
    target: DataFrame, source: DataFrame, keys: Sequence[str], where: str
) -> DataFrame:
    """Set the source's non-key columns on rows matching the SQL predicate, to null if unmatched."""
    return _assign_from_source(target, source, keys, where)


def fill_from(
    target: DataFrame, source: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Fill nulls in ``column`` from the source."""
    return _assign_from_source(
        target, source.select(*keys, column), keys, f"{column} IS NULL"
    )


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    guard: Column,
) -> DataFrame:
    """Update ``columns`` of matched target rows that pass ``guard``; insert unmatched source rows.

    Both sides have the same columns and may contain duplicate keys. The job fails if source rows
    would update the same target row to different values. Adds two columns: ``action``, and
    ``matches``, the number of source rows matching the target row.
    """
    source_updates = (
        source.groupBy(*keys, struct(*columns).alias("_offer"))
        .count()
        .groupBy(*keys)
        .agg(
            F.max("_offer").alias("_offer"),
            count("*").alias("_variants"),
            F.sum("count").alias("matches"),
        )
    )
    conflict_error = raise_error(
        "several source rows update one target row to different values"
    )
    action = (
        when(col("matches").isNull(), UNTOUCHED)
        .when(guard, when(col("_variants") > 1, conflict_error).otherwise(UPDATED))
        .otherwise(PROTECTED)
    )
    classified = (
        join_lookup(target, source_updates, keys)
        .withColumn("action", action)
        .fillna({"matches": 0})
    )
    new_values = {name: col(f"_offer.{name}") for name in columns}
    updated_target = update_where(classified, col("action") == UPDATED, new_values)
    inserted = anti_join(source, target, keys).withColumns(
        {"action": lit(INSERTED), "matches": lit(0)}
    )
    return updated_target.select(*target.columns, "action", "matches").unionByName(
        inserted
    )


def count_merge_actions(
    df: DataFrame,
    is_target: Column,
    keys: Sequence[str],
    guard: Column,
    by: Sequence[str],
) -> DataFrame:
    """Count the rows per action that ``merge_upsert`` would return, grouped ``by`` a subset of keys.

    ``df`` contains both target and source rows. ``conflicts`` counts the updated rows that match
    multiple source rows. Counting each side per key instead of joining takes a single pass and
    pre-aggregates hot keys before the shuffle.
    """
    key_counts = df.groupBy(*keys).agg(
        count_if(is_target).alias("_targets"),
        count_if(is_target & guard).alias("_passing"),
        count_if(~is_target).alias("_sources"),
    )
    is_matched = f"{all_not_null_sql(keys)} AND _targets > 0 AND _sources > 0"
    count_exprs = {
        UNTOUCHED: f"if({is_matched}, 0, _targets)",
        PROTECTED: f"if({is_matched}, _targets - _passing, 0)",
        UPDATED: f"if({is_matched}, _passing, 0)",
        INSERTED: f"if({is_matched}, 0, _sources)",
        "conflicts": f"if({is_matched} AND _sources > 1, _passing, 0)",
    }
    aggregates = [
        expr(f"sum({value}) AS {name}") for name, value in count_exprs.items()
    ]
    return key_counts.groupBy(*by).agg(*aggregates)


def replace_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the target rows whose key appears in the source, then insert all source rows."""
    return anti_join(target, source, keys).unionByName(source)


def _assign_from_source(
    target: DataFrame, source: DataFrame, keys: Sequence[str], where: str
) -> DataFrame:
    update_columns = [name for name in source.columns if name not in keys]
    packed_source = source.selectExpr(
        *keys, f"struct({', '.join(update_columns)}) AS _source"
    )
    select_exprs = [
        (
            f"if({where}, _source.{name}, {name}) AS {name}"
            if name in update_columns
            else name
        )
        for name in target.columns
    ]
    return join_lookup(target, packed_source, keys).selectExpr(*select_exprs)
