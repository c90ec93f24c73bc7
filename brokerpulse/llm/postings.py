"""An inverted index, partitioned by document into self-contained shards.

Each shard is one row holding its sorted document ids and their lengths, its terms, and a posting
list of document indices and term frequencies per term. Shards are built by the task that reads the
texts, so indexing needs no shuffle and frequent terms cannot skew shard sizes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from brokerpulse.llm.texts import (
    alphanumeric_words,
    iter_document_blocks,
    batch_by_size,
    ranges,
    run_offsets,
)

SHARD_BYTES = 16 << 20

# ``places`` (document indices) and ``counts`` (term frequencies) are packed in term order, using
# the narrowest unsigned type that fits the shard's values.
_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<string>, sizes array<bigint>,"
    " places binary, counts binary"
)


def build_index(
    documents: DataFrame,
    vocabulary: pa.Array | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Index the alphanumeric words of each full ``text`` into shards that can be saved as Parquet.

    If ``vocabulary`` is given, out-of-vocabulary terms count only towards document lengths. Rows
    with a null ``doc_id`` or no terms are dropped. Duplicate rows are indexed separately.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in batch_by_size(
            iter_document_blocks(batches), lambda block: block[1].nbytes, shard_bytes
        ):
            yield _build_shard_row(blocks, vocabulary)

    texts = documents.select(col("doc_id").cast("long"), "text").dropna()
    return texts.mapInArrow(build_shards, _SCHEMA).withColumn(
        "split", spark_partition_id()
    )


@dataclass(frozen=True)
class Shard:
    """A shard's posting lists, concatenated in vocabulary order. ``sizes`` holds their lengths."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    counts: np.ndarray


def read_shards(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[Shard]:
    """Decode each index row into a ``Shard``. Missing terms get an empty posting list."""
    for batch in batches:
        for row in batch.to_struct_array():
            doc_ids, lengths, stored_sizes = (
                row[name].values.to_numpy() for name in ("doc_ids", "lengths", "sizes")
            )
            term_ids = (
                pc.index_in(vocabulary, row["terms"].values)
                .fill_null(len(stored_sizes))
                .to_numpy()
            )
            starts = run_offsets(stored_sizes)
            sizes = np.append(stored_sizes, 0)[term_ids]
            posting_indices = ranges(starts[term_ids], sizes)
            doc_indices = _unpack_uints(row["places"], starts[-1])[
                posting_indices
            ].astype(np.int64)
            counts = _unpack_uints(row["counts"], starts[-1])[posting_indices].astype(
                np.int64
            )
            yield Shard(doc_ids, lengths, sizes, doc_indices, counts)


def corpus_statistics(
    index: DataFrame, vocabulary: pa.Array
) -> tuple[int, int, np.ndarray]:
    """Return the document count, total token count and document frequency of each term."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 + len(vocabulary), np.int64)
        for batch in batches:
            lengths, terms, sizes = (column.flatten() for column in batch.columns)
            totals[:2] += len(lengths), lengths.to_numpy().sum()
            term_ids = pc.index_in(terms, vocabulary)
            np.add.at(
                totals[2:], term_ids.drop_null(), sizes.filter(term_ids.is_valid())
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    partial_sums = index.select("lengths", "terms", "sizes").mapInArrow(
        sum_partition, "cell long, total long"
    )
    cells, sums = partial_sums.groupBy("cell").sum("total").toArrow().columns
    totals = np.zeros(2 + len(vocabulary), np.int64)
    totals[cells.to_numpy()] = sums.to_numpy()
    return int(totals[0]), int(totals[1]), totals[2:]


def _build_shard_row(
    blocks: list[tuple[pa.Array, pa.Array]], vocabulary: pa.Array | None
) -> pa.RecordBatch:
    doc_ids = np.concatenate([ids for ids, _ in blocks])
    words, lengths = zip(
        *(alphanumeric_words(texts) for _, texts in blocks), strict=True
    )
    words = pa.chunked_array(words)
    lengths = np.concatenate(lengths)
    terms = words.unique() if vocabulary is None else vocabulary.cast(words.type)
    term_ids = pc.index_in(words, terms).fill_null(-1).to_numpy()

    # Sort documents with no terms last so they can be sliced off.
    doc_order = np.lexsort((doc_ids, lengths == 0))
    pairs = np.repeat(np.argsort(doc_order), lengths) + term_ids * np.int64(
        len(doc_order)
    )
    pairs, counts = np.unique(pairs[term_ids >= 0], return_counts=True)
    sizes = np.bincount(pairs // len(doc_order), minlength=len(terms))
    doc_order = doc_order[: np.count_nonzero(lengths)]
    columns = {
        "doc_ids": doc_ids[doc_order],
        "lengths": lengths[doc_order],
        "terms": terms.filter(sizes > 0).cast(pa.string()),
        "sizes": sizes[sizes > 0],
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }
    row |= {"places": _pack_uints(pairs % len(doc_ids)), "counts": _pack_uints(counts)}
    return pa.record_batch(row)


def _pack_uints(values: np.ndarray) -> pa.Array:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return pa.array([values.astype(f"<u{width}").tobytes()], pa.binary())


def _unpack_uints(packed: pa.BinaryScalar, count: int) -> np.ndarray:
    data = packed.as_buffer()
    return np.frombuffer(data, f"<u{len(data) // count if count else 1}")
