"""Runtime filters built from one DataFrame's keys to prune the scan of another.

Each filter has a bounded size regardless of the key count, and has no false negatives. False
positives are possible, so follow the filter with a join when exact results are needed.
"""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    col,
    expr,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from brokerpulse.operators.joins import semi_join
from brokerpulse.operators.sizes import is_broadcastable

# Caps a Bloom filter at 8 MB. At four keys per word, the false positive rate is 1 in 200.
MAX_BLOOM_WORDS = 1 << 20
MAX_RANGES = 32

_KEYS_PER_WORD = 4
_SATURATION_KEYS_PER_WORD = 40
_BITS_PER_KEY = 4
_RANGE_CELLS = 4096


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is in ``keys_df``, prefiltering before any shuffle.

    Null keys never match. See ``build_join_prefilter`` for the requirements on ``keys_df``.
    """
    keys_df = keys_df.select(key)
    return semi_join(df.filter(build_join_prefilter(keys_df, key)), keys_df, [key])


def build_join_prefilter(lookup_df: DataFrame, key: str) -> Column:
    """Return a Bloom filter to apply before joining ``lookup_df``, or true if it is broadcastable.

    The filter reads the lookup twice, so it should be materialized. The join key must have the
    same type on both sides.
    """
    return (
        lit(True) if is_broadcastable(lookup_df) else build_bloom_filter(lookup_df, key)
    )


def build_bloom_filter(
    keys_df: DataFrame, key: str, max_words: int = MAX_BLOOM_WORDS
) -> Column:
    """Return a predicate matching every non-null ``key`` in ``keys_df``, or all rows if saturated.

    All of a key's bits are in one 64-bit word, so a probe is one memory access in generated code.
    Spark only injects its own runtime Bloom filter when the build side is small and has a simple
    filter.
    """
    (key_count,) = keys_df.agg(approx_count_distinct(key)).first()
    if key_count > max_words * _SATURATION_KEYS_PER_WORD:
        return lit(True)
    key_hash = xxhash64(key)
    num_words = min(max(math.ceil(key_count / _KEYS_PER_WORD), 1), max_words)
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bit_masks = [single_bit(shiftright(key_hash, 6 * i)) for i in range(_BITS_PER_KEY)]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    return has_bits(build_bitmaps(keys_df, word_index, mask).scalar(), word_index, mask)


def build_range_filter(
    keys_df: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> Column:
    """Return a range predicate matching every integer ``key`` in ``keys_df``, including null.

    The bounds are literals, so Parquet can check them against file and page statistics, and check
    single values against its own Bloom filters. The ranges exclude the widest gaps between keys.
    """
    key_col = col(key)
    min_key, max_key, has_null = keys_df.agg(
        F.min(key), F.max(key), bool_or(key_col.isNull())
    ).first()
    predicates = [key_col.isNull()] if has_null else []
    if min_key is not None:
        bin_width = (max_key - min_key) // _RANGE_CELLS + 1
        bins = keys_df.filter(key_col.isNotNull()).groupBy(
            expr(f"{key} div {bin_width}").alias("cell")
        )
        ranges = sorted(row[1:] for row in bins.agg(F.min(key), F.max(key)).collect())
        predicates += [
            key_col == lower if lower == upper else key_col.between(lower, upper)
            for lower, upper in _merge_closest_ranges(ranges, max_ranges)
        ]
    return reduce(or_, predicates, lit(False))


def build_bitmaps(
    df: DataFrame, word_index: Column, mask: Column, *group_cols: str
) -> DataFrame:
    """Build a ``bitmap`` per group: a bigint array with each row's ``mask`` set at ``word_index``.

    A single task builds each group's array, so the caller must bound the word indices.
    """
    gap_sql = "entry.word - ifnull(get(entries, place - 1).word + 1, 0)"
    zero_pad_sql = (
        f"(entry, place) -> array_append(array_repeat(0L, {gap_sql}), entry.bits)"
    )
    return (
        df.groupBy(*group_cols, word_index.cast("int").alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .groupBy(*group_cols)
        .agg(expr("sort_array(collect_list(struct(word, bits))) AS entries"))
        .selectExpr(
            *group_cols, f"flatten(transform(entries, {zero_pad_sql})) AS bitmap"
        )
    )


def has_bits(bitmap: Column, word_index: Column, mask: Column) -> Column:
    """Check whether all bits of ``mask`` are set in ``bitmap[word_index]``; false if out of bounds."""
    return (
        bitwise_not(get(bitmap, word_index.cast("int"))).bitwiseAND(mask).eqNullSafe(0)
    )


def single_bit(bit_index: Column) -> Column:
    """Return a bigint mask with only bit ``bit_index`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def _merge_closest_ranges(
    ranges: list[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    starts = [0, *sorted(indices_by_gap[: max_ranges - 1])]
    stops = [*starts[1:], len(ranges)]
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in zip(starts, stops, strict=True)
    ]
