"""Pack tokenised documents into fixed-length training sequences, splitting only oversized ones.

Spark computes a histogram of piece lengths, ``packing_plan`` turns it into placements, and each
piece is joined to its placement by its rank among pieces of the same length. The packing is
therefore global across the corpus, although each task sees only its own partition.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from brokerpulse.llm.corpus import get_shuffle_partitions
from brokerpulse.llm.packing_plan import GROUPS, Pattern, plan_sequences
from brokerpulse.llm.texts import ranges
from brokerpulse.llm.tokenizing import SharedTokenizer, ids_to_binary_array
from brokerpulse.operators.bounded import collect_bounded
from brokerpulse.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)
_SLICES_PER_PARTITION = 8


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise each full ``text``, append ``end_id``, and split documents over ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first piece can be shorter than
    ``capacity``. A null or empty text yields just the end id. Rows with a null or duplicate id are
    split like any other, and other columns are ignored.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path, end_id)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_lengths in tokenizer.encode_documents(batches):
            n_pieces = -(-doc_lengths // capacity)
            pieces = ranges(np.zeros_like(n_pieces), n_pieces)
            ends = (
                np.repeat(doc_lengths - (n_pieces - 1) * capacity, n_pieces)
                + pieces * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(
                        np.repeat(np.arange(len(n_pieces)), n_pieces)
                    ),
                    "piece": pieces.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": ids_to_binary_array(token_ids, lengths),
                }
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        split_documents,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS
) -> DataFrame:
    """Add or replace each row's ``sequence_id`` and ``offset``, both contiguous from 0.

    Each ``length`` must be between 1 and ``capacity``. Pieces of equal length, including duplicate
    rows, are interchangeable and each get their own slot. Empty input yields no sequences.
    """
    spark = pieces.sparkSession
    nested = pieces.drop("sequence_id", "offset").select(
        "length", struct("*").alias("row")
    )
    materialized = materialize(nested, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in collect_bounded(
        materialized.groupBy("length").count(), capacity
    ):
        if length not in range(1, capacity + 1):
            raise ValueError(
                f"a piece of length {length} fits no sequence of {capacity}"
            )
        histogram[length] = count

    # Safe to broadcast: like the histogram, the placement table's size is bounded by the capacity.
    placements = broadcast(
        spark.createDataFrame(_build_placements(plan_sequences(histogram, groups)))
    )
    joined = _rank_within_length(materialized, histogram).join(placements, "length")
    return joined.filter("first_rank <= rank AND rank < stop_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``.

    Null and duplicate document ids are preserved. Empty input yields no sequences.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _rank_within_length(materialized: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank rows from 0 within each length, salting frequent lengths into slices to avoid skew.

    The salt and sort order derive from a row's position in the materialised files, so even
    duplicate rows are distributed and ranks are deterministic across task retries.
    """
    spark = materialized.sparkSession
    total_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(materialized)
    slices = 1 + histogram * total_slices // max(histogram.sum(), 1)
    slice_counts = spark.createDataFrame(
        pa.table({"length": range(len(slices)), "slices": slices})
    )
    salted = (
        materialized.select("*", "_metadata.file_name", "_metadata.row_index")
        .join(broadcast(slice_counts), "length")
        .withColumn("slice", pmod(xxhash64("row_index"), "slices"))
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("slice")) - col(
        "count"
    )
    slice_offsets = (
        salted.groupBy("length", "slice").count().withColumn("before", offset)
    )
    slice_window = Window.partitionBy("length", "slice").orderBy(
        "row_index", "file_name"
    )
    rank = col("before") + row_number().over(slice_window) - 1
    return salted.join(slice_offsets, ["length", "slice"]).select(
        "length", "row", rank.alias("rank")
    )


def _build_placements(patterns: Sequence[Pattern]) -> pa.Table:
    """Build one row per pattern run with its rank range and starting sequence and offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for _, runs, count in patterns:
        offset = 0
        for length, repeats in runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * count
            rows.append(
                (length, first_rank, next_rank[length], repeats, sequence_id, offset)
            )
            offset += repeats * length
        sequence_id += count
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(list(columns), _PLACEMENT_COLUMNS)
