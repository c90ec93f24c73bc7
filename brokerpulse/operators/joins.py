"""Equi-joins that tolerate skewed join keys.

These joins use no hints. Spark broadcasts a side only when its estimated or measured size is under
the session's threshold, and shuffles it otherwise.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from brokerpulse.operators.sizes import is_broadcastable


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    only_where: str = "true",
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner and left outer, semi or anti joins.

    Left rows that fail the SQL condition ``only_where`` match nothing.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    predicates = [f"{key} <=> {alias}" for key, alias in aliases.items()]
    condition = expr(" AND ".join([*predicates, f"({only_where})"]))
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    only_where: str = "true",
) -> DataFrame:
    """Join ``df`` to a lookup aggregated to one row per key. Null keys never match.

    The result is the same as a plain join. However, a plain join reuses the partitioning of the
    lookup's aggregate, and adaptive query execution only splits a skewed join when both sides come
    directly from a shuffle. The null-safe comparison forces that shuffle on the lookup side.
    """
    return join_null_safe(
        df, lookup_df, keys, how, f"{all_not_null_sql(keys)} AND ({only_where})"
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``other_df``, deduplicating its keys before the shuffle."""
    return join_lookup(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that ``semi_join`` excludes, including those with a null key."""
    return join_lookup(df, other_df.select(*keys).distinct(), keys, "left_anti")


def join_lookup_salted(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    num_hot_keys: int = 50,
    num_salts: int = 256,
) -> DataFrame:
    """Left-join scanned facts to one lookup row per key, salting hot keys across many tasks.

    Use this for joins that cannot pre-aggregate. A broadcastable lookup needs no salt, because the
    facts are not shuffled. Otherwise, one scan of the key column finds the most frequent keys, and
    only their lookup rows are replicated; all other keys join as usual. The salt comes from the
    input partition ID, so duplicate rows spread as evenly as distinct ones and salting is
    deterministic across task retries.
    """
    if is_broadcastable(lookup_df):
        return fact_df.join(lookup_df, key, "left")
    hot_key_rows = (
        fact_df.groupBy(key).count().orderBy(desc("count"), key).take(num_hot_keys)
    )
    is_hot = col(key).isNull() | col(key).isin([row[key] for row in hot_key_rows])
    num_replicas = when(is_hot, num_salts).otherwise(1)
    salted_df = fact_df.withColumn("_salt", spark_partition_id() % num_replicas)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_replicas - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def fan_out(
    df: DataFrame, values_df: DataFrame, column: str, limit: int = 10_000
) -> DataFrame:
    """Repeat each row for every distinct value of ``column`` in ``values_df``.

    Intended for short lists, such as the alerts due on a day; more than ``limit`` values fail the
    job. A scalar subquery returns the values as one array to explode, avoiding a join or shuffle
    of ``df``.
    """
    error_sql = f"raise_error('more than {limit} values of {column}')"
    values_sql = (
        f"if(size(collect_set({column})) > {limit}, {error_sql}, collect_set({column}))"
    )
    return df.select(
        "*", explode(values_df.selectExpr(values_sql).scalar()).alias(column)
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the result combines several fact tables in one shuffle and avoids join skew.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def all_not_null_sql(columns: Sequence[str]) -> str:
    """Return a SQL predicate requiring all ``columns`` to be non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)
