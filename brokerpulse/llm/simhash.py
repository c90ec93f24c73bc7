"""SimHash near-duplicate detection using covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Two fingerprints
within the Hamming radius agree on all bits of at least one mask, so they always share a bucket.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Oversized buckets are
split by reapplying the scheme to the bits outside their mask, which introduces no false negatives.
"""

from collections.abc import Iterator
from functools import cache, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    lit,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from brokerpulse.llm.corpus import get_shuffle_partitions
from brokerpulse.llm.texts import (
    lower_case_words,
    ranges,
    run_offsets,
    iter_text_blocks,
    utf8_bytes,
)
from brokerpulse.operators.components import (
    LINK_SCHEMA,
    connected_components,
    contract_to_stars,
)
from brokerpulse.operators.joins import join_lookup, join_lookup_salted, anti_join
from brokerpulse.operators.key_filters import build_bloom_filter
from brokerpulse.operators.ranking import top_k_per_group
from brokerpulse.sources.scratch import materialize, staging

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET = 1024
HASH_SEED = 42

_BLOCK_BYTES = 1 << 20


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bitwise majority of its word shingles' XXH64 hashes.

    ASCII letters are lowercased and repeated shingles count each time. A text with fewer than
    ``shingle_words`` words forms one shingle. Nulls and texts with no words get fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(texts, _BLOCK_BYTES)
        return pa.array(
            np.concatenate(
                [_compute_fingerprints(block, shingle_words) for block in blocks]
            )
        )

    return simhash(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``group`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``group`` is the minimum
    fingerprint in the row's connected component and ``component_id`` is the minimum ``doc_id``,
    null only if all ids in the group are null. Texts with no words form one group.

    Duplicate rows are preserved, and sharing a ``doc_id`` does not connect rows. Other columns are
    ignored. ``max_bucket`` does not affect the result. Empty input returns an empty DataFrame.
    """
    fingerprints = documents.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    # Materialize first: two Python operators in a stage would leave two long-lived workers per core.
    edges = materialize(
        find_near_duplicate_edges(fingerprints, max_distance, max_bucket), "links"
    )
    groups = connected_components(edges)
    grouped = join_lookup_salted(
        fingerprints, groups.toDF("fingerprint", "group"), "fingerprint"
    )
    grouped = materialize(
        grouped.withColumn("group", coalesce("group", "fingerprint")), "groups"
    )
    min_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_lookup(grouped, min_ids, ["group"]).select(
        *fingerprints.columns, "group", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the lowest ``doc_id`` in each near-duplicate group, with all columns.

    Ties are broken by text hash, then by row hash. A Bloom filter on the keys of dropped rows lets
    the other rows bypass the shuffle. It is effective for up to tens of millions of dropped rows.
    """

    def build_key(text_hash: Column | str) -> Column:
        return concat_ws(":", "doc_id", text_hash).alias("key")

    with staging() as scope:
        groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
        min_id_rows = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
        retained = min_id_rows.groupBy("group", "doc_id").agg(
            F.min("text_hash").alias("text_hash")
        )
        retained_keys = retained.select(
            build_key("text_hash"), lit(True).alias("stays")
        )
        counts = (
            groups.groupBy(build_key("text_hash"))
            .count()
            .join(retained_keys, "key", "left")
        )
        duplicate_keys = scope.keep(
            materialize(counts.filter("count > 1 OR stays IS NULL"), "contested")
        )

    keyed = documents.select(build_key(xxhash64("text")), struct("*").alias("row"))
    maybe_duplicate = build_bloom_filter(duplicate_keys, "key")
    deduped = top_k_per_group(
        keyed.filter(maybe_duplicate), ["key"], [expr("xxhash64(string(row))")], 1
    )
    retained_rows = anti_join(deduped, duplicate_keys.filter("stays IS NULL"), ["key"])
    return (
        keyed.filter(~maybe_duplicate)
        .select("row.*")
        .union(retained_rows.select("row.*"))
    )


def find_near_duplicate_edges(
    df: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return edges connecting near-duplicate ``fingerprint`` values.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    """
    if max_bucket < 2**max_distance:
        raise ValueError(
            f"a distance of {max_distance} needs buckets of {2**max_distance} or more"
        )
    bucket_cols = ["mask", "key"]

    def assign_buckets(members: DataFrame, masks: Column) -> DataFrame:
        # Set the partition count explicitly so that AQE does not size tasks by the pre-explode data.
        repartitioned = members.repartition(
            get_shuffle_partitions(members), "fingerprint"
        )
        masked = repartitioned.select("fingerprint", explode(masks).alias("mask"))
        return masked.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))

    @arrow_udf("array<bigint>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        refine = cache(lambda mask: covering_masks(max_distance, mask))
        return pa.array(map(refine, masks.to_pylist()), pa.list_(pa.int64()))

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            pairs
            for batch in batches
            for pairs in _iter_near_pairs(batch["members"], max_distance)
        )

    distinct = materialize(df.select("fingerprint").distinct(), "distinct")
    entries = assign_buckets(
        distinct, lit(covering_masks(max_distance)).cast("array<bigint>")
    )
    finalized = []
    while True:
        oversized = (
            entries.groupBy(*bucket_cols).count().filter(col("count") > max_bucket)
        )
        refined_masks = refine_masks("mask").alias("finer")
        oversized = materialize(
            oversized.select(*bucket_cols, refined_masks), "crowded"
        )
        if oversized.isEmpty():
            break
        finalized.append(entries.join(oversized, bucket_cols, "left_anti"))
        entries = materialize(
            assign_buckets(entries.join(oversized, bucket_cols), col("finer")),
            "refined",
        )
    # Skip map-side aggregation: most buckets have one member and none is large.
    buckets = (
        reduce(DataFrame.unionByName, finalized, entries)
        .repartition(*bucket_cols)
        .groupBy(*bucket_cols)
    )
    members = buckets.agg(collect_set("fingerprint").alias("members")).select("members")
    return members.filter(size("members") > 1).mapInArrow(build_edges, LINK_SCHEMA)


def covering_masks(radius: int, parent_mask: int = 0) -> list[int]:
    """Return a covering family of signed 64-bit masks that extend ``parent_mask``.

    For any ``radius`` free bits (those outside ``parent_mask``), some mask excludes all of them.

    Each free bit gets a label of ``radius + 1`` bits, and each non-zero vector of that length
    selects the bits whose label it is not orthogonal to over GF(2). Any ``radius`` labels are all
    orthogonal to some such vector. Odd-weight labels come first, so that each mask selects about
    half of the free bits even when there are few.
    """
    vectors = range(1, 2 ** (radius + 1))
    labels = sorted(
        vectors, key=lambda label: (label.bit_count() % 2 == 0, label.bit_count())
    )
    free_bits = [bit for bit in range(64) if not parent_mask >> bit & 1]

    def build_mask(vector: int) -> int:
        selected = sum(
            (labels[i % len(labels)] & vector).bit_count() % 2 << bit
            for i, bit in enumerate(free_bits)
        )
        return parent_mask | int.from_bytes(selected.to_bytes(8), signed=True)

    return sorted(set(map(build_mask, vectors)))


def _compute_fingerprints(block: pa.LargeStringArray, shingle_words: int) -> np.ndarray:
    words, n_words = lower_case_words(block)
    data, offsets = utf8_bytes(words)
    joined_words = np.insert(data, offsets[1:], ord(" ")).tobytes()
    offsets = offsets + np.arange(len(offsets))
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    start_idx = ranges(run_offsets(n_words)[:-1], n_shingles)
    starts = offsets[start_idx]
    ends = offsets[start_idx + np.repeat(widths, n_shingles)] - 1
    shingles = map(
        joined_words.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )
    return _majority_bits(hashes, n_shingles)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each run of hashes, using byte-value histograms."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    offsets = np.repeat(256 * np.arange(len(counts)), counts)
    votes = [
        np.bincount(offsets + values, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > counts[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def _iter_near_pairs(buckets: pa.ListArray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield the pairs in each bucket that are within Hamming distance ``max_distance``.

    Each iteration compares members a fixed offset apart, vectorized across all buckets.
    """
    members = buckets.flatten().to_numpy()
    sizes = np.diff(buckets.offsets)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[indices + offset < bucket_ends[indices]]
        pairs = np.stack([members[indices], members[indices + offset]])
        yield pairs[
            :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        ]
