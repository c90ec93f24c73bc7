"""Hash-partition rows by key and join co-partitioned DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brokerpulse.sources.buckets import BUCKET_SLOT_COLUMN


def repartition_by_slot(
    df: DataFrame, key_exprs: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Add the slot column, a hash of the SQL ``key_exprs`` that skips nulls, and repartition by it.

    Downstream aggregates and windows that include the slot in their keys need no further shuffle.
    """
    hashed_df = df.selectExpr(
        "*", f"xxhash64({', '.join(key_exprs)}) AS {BUCKET_SLOT_COLUMN}"
    )
    return (
        hashed_df.repartition(buckets, BUCKET_SLOT_COLUMN)
        if buckets
        else hashed_df.repartition(BUCKET_SLOT_COLUMN)
    )


def join_colocated(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], only_where: str = "true"
) -> DataFrame:
    """Left-join on the slot and ``keys`` without shuffling a side that is already bucketed.

    Key comparison is null-safe. The lookup must have only a few rows per slot.
    """
    key_struct = f"struct({', '.join(keys)})"
    value_cols = [
        name for name in lookup_df.columns if name not in (BUCKET_SLOT_COLUMN, *keys)
    ]
    right_df = lookup_df.selectExpr(
        f"{BUCKET_SLOT_COLUMN} AS _found_slot",
        f"{key_struct} AS _found_key",
        *value_cols,
    )
    # Use BETWEEN: an equality would add the keys to the required partitioning and shuffle both sides.
    condition = f"{BUCKET_SLOT_COLUMN} = _found_slot AND {key_struct} BETWEEN _found_key AND _found_key AND ({only_where})"
    return df.join(right_df.hint("merge"), expr(condition), "left").drop(
        "_found_slot", "_found_key"
    )
