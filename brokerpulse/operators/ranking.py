"""Top-k selection, ranking and prefix sums that avoid sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, log2, signum, struct

from brokerpulse.functions.numbers import zero_if_null
from brokerpulse.operators.joins import join_null_safe

_BANDS_PER_DOUBLING = 256


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the greatest ``order_cols`` tuple per key, compared left to right with null lowest.

    Partial aggregation reduces each input partition to one row per key before the shuffle.
    """
    max_struct = F.max(struct(*order_cols)).alias("_best")
    return df.groupBy(*keys).agg(max_struct).select(*keys, "_best.*")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    k: int,
    rank: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column ``rank``.

    Because ``k`` is a literal, Spark limits each input partition to ``k`` rows per group before
    the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def top_k_candidates(
    df: DataFrame, group_cols: Sequence[str], score_col: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows by score, plus any others in the k-th row's score band.

    For large ``k``, even ``k`` rows per input partition can overload the task that ranks a group.
    A score histogram prunes nearly all of them first. ``df`` is read twice.
    """
    banded_df = df.withColumn("_band", _band(col(score_col)))
    band_keys = [*group_cols, "_band"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(desc("_band"))
    )
    histogram_df = (
        banded_df.groupBy(*band_keys).count().withColumn("reached", cumulative_count)
    )
    top_bands_df = histogram_df.filter(col("reached") - col("count") < k).select(
        *band_keys
    )
    return join_null_safe(banded_df, top_bands_df, band_keys, "left_semi").drop("_band")


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    position: Column,
    amounts: Mapping[str, Column],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add each amount's exclusive prefix sum per group, ordered by numeric ``position``, then ``ties``.

    A plain running sum processes a whole group in one task. Here, positions are binned into narrow
    logarithmic bands: sums are computed within each band in parallel, and only the band totals, a
    few thousand at most, are accumulated across the group.
    """

    def exclusive_sum(
        amount: Column, partition_cols: Sequence[str], *order_cols: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return zero_if_null(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    banded_df = df.withColumn("_band", _band(position))
    band_keys = [*group_cols, "_band"]
    band_offsets = [
        exclusive_sum(col(name), group_cols, "_band").alias(f"_{name}")
        for name in amounts
    ]
    offsets_df = (
        banded_df.groupBy(*band_keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(*band_keys, *band_offsets)
    )
    prefix_sums = [
        (col(f"_{name}") + exclusive_sum(amount, band_keys, position, *ties)).alias(
            name
        )
        for name, amount in amounts.items()
    ]
    return join_null_safe(banded_df, offsets_df, band_keys).select(
        *df.drop(*amounts).columns, *prefix_sums
    )


def compute_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    position: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """For each group and distinct numeric ``position``, sum each amount over all lower positions."""
    totals_df = df.groupBy(*group_cols, position).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    total_cols = {name: col(name) for name in amounts}
    return with_prefix_sums(totals_df, group_cols, col(position), total_cols)


def _band(position: Column) -> Column:
    value = position.cast("double")
    return floor(signum(value) * log2(F.abs(value) + 1) * _BANDS_PER_DOUBLING)
