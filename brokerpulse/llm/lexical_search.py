"""BM25 top-k search for a set of text queries, using exact integer arithmetic.

Queries are sent to the index in bounded-size blocks, so postings are not shuffled. Each shard finds
its local top k using ``score_intervals``. Shards are searched in batches of increasing size. The
current k-th score is the pruning threshold for the next batch, so later shards terminate early and
usually return no matches.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, explode, octet_length, xxhash64

from brokerpulse.llm.postings import Shard, build_index, corpus_statistics, read_shards
from brokerpulse.llm.score_intervals import ImpactLists
from brokerpulse.llm.texts import alphanumeric_words, run_offsets, iter_text_blocks
from brokerpulse.operators.bounded import collect_distinct_values
from brokerpulse.operators.joins import union_all
from brokerpulse.operators.ranking import top_k_per_group, with_prefix_sums
from brokerpulse.sources.scratch import materialize, staging

# Size limit for the distinct query terms in a block. The block's last query may exceed it.
QUERY_BLOCK_BYTES = 4 << 20

_SHARD_BATCH_GROWTH = 16
_MATCH_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in percent. Scales weights by 1e3 and impacts by 1e6."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weights(self, n_docs: int, doc_freqs: np.ndarray) -> np.ndarray:
        ratios = (2 * n_docs + 2) / (2 * doc_freqs + 1)
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def impacts(self, shard: Shard, n_docs: int, total_terms: int) -> np.ndarray:
        # Use Python integers because document length times corpus size can overflow int64.
        length_norm = (
            self.b_percent * shard.lengths.astype(object) * n_docs // total_terms
        )
        damping = self.k1_tenths * (100 - self.b_percent + length_norm.astype(np.int64))
        return 10**9 * shard.counts // (1000 * shard.counts + damping[shard.places])


def search_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    scorer: Bm25 = Bm25(),
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each query.

    The output columns are ``item_id``, ``rank``, ``doc_id`` and ``score``. Terms are the
    alphanumeric words of the full ``text``; null text has none, and query terms are deduplicated.
    Ties are broken by ascending ``doc_id``. Duplicate documents are counted and ranked separately.
    Queries sharing an ``item_id`` are merged. Rows with a null ID are dropped and other columns are
    ignored. The result is empty if either input is empty.

    Only query terms are indexed. Use ``search_index`` to search the same corpus repeatedly.
    """

    def get_index(vocabulary: pa.Array) -> DataFrame:
        return materialize(build_index(documents, vocabulary), "postings")

    return _search(get_index, queries, k, scorer, block_bytes)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    scorer: Bm25 = Bm25(),
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Like ``search_documents``, but use a stored ``postings.build_index`` index of all terms."""
    return _search(lambda _: index, queries, k, scorer, block_bytes)


@dataclass(frozen=True)
class _QueryBlock:
    """Queries sorted by ID, with their terms encoded as indices into ``vocabulary``."""

    item_ids: np.ndarray
    terms: list[np.ndarray]
    vocabulary: pa.Array


def _search(
    get_index: Callable[[pa.Array], DataFrame],
    queries: DataFrame,
    k: int,
    scorer: Bm25,
    block_bytes: int,
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    empty = queries.sparkSession.range(0)
    results = [
        empty.selectExpr(
            "id AS item_id", "int(id) AS rank", "id AS doc_id", "id AS score"
        )
    ]
    for block in _iter_query_blocks(queries, block_bytes):
        with staging() as scope:
            results.append(
                scope.keep(_search_block(get_index(block.vocabulary), block, k, scorer))
            )
    return union_all(*results)


def _iter_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[_QueryBlock]:
    @arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words, lengths = zip(
            *map(alphanumeric_words, iter_text_blocks(texts)), strict=True
        )
        all_words = pa.concat_arrays(words).cast(pa.string())
        return pa.ListArray.from_arrays(run_offsets(np.concatenate(lengths)), all_words)

    valid_df = queries.select(col("item_id").cast("long"), "text").dropna()
    query_terms = valid_df.select(
        "item_id", explode(tokenize("text")).alias("term")
    ).distinct()
    query_terms = materialize(query_terms, "terms")
    sizes = query_terms.groupBy("item_id").agg(
        F.sum(octet_length("term") + 8).alias("bytes")
    )
    sum_columns = {"at": col("bytes")}
    offsets = with_prefix_sums(
        sizes, [], xxhash64("item_id"), sum_columns, ties=["item_id"]
    )
    blocks = materialize(
        offsets.selectExpr("item_id", f"at div {block_bytes} AS block"), "blocks"
    )
    for block_id in collect_distinct_values(blocks, "block"):
        block_queries = blocks.filter(col("block") == block_id)
        rows = (
            query_terms.join(block_queries, "item_id", "left_semi")
            .toArrow()
            .sort_by("item_id")
        )
        item_ids, starts = np.unique(rows["item_id"], return_index=True)
        encoded = rows["term"].combine_chunks().dictionary_encode()
        yield _QueryBlock(
            item_ids,
            np.split(encoded.indices.to_numpy(), starts[1:]),
            encoded.dictionary,
        )


def _search_block(
    index: DataFrame, block: _QueryBlock, k: int, scorer: Bm25
) -> DataFrame:
    n_docs, total_terms, doc_freqs = corpus_statistics(index, block.vocabulary)
    weights = scorer.weights(n_docs, doc_freqs)

    def find_matches(shards: DataFrame, thresholds: np.ndarray) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in read_shards(batches, block.vocabulary):
                impacts = scorer.impacts(shard, n_docs, total_terms)
                yield _search_shard(shard, impacts, block, weights, k, thresholds)

        return shards.mapInArrow(search_partition, _MATCH_SCHEMA)

    top_matches = []
    thresholds = np.ones(len(block.item_ids), np.int64)
    for shard_batch in _iter_shard_batches(index):
        if top_matches:
            kth_matches = top_matches[0].filter(col("rank") == k).toArrow()
            thresholds[block.item_ids.searchsorted(kth_matches["item_id"])] = (
                kth_matches["score"]
            )
        candidates = union_all(find_matches(shard_batch, thresholds), *top_matches)
        ranked = top_k_per_group(
            candidates, ["item_id"], [desc("score"), "doc_id"], k, "rank"
        )
        top_matches = [materialize(ranked, "matches")]
    return top_matches[0]


def _iter_shard_batches(index: DataFrame) -> Iterator[DataFrame]:
    """Yield shards in exponentially growing batches, starting with one input split per core."""
    (max_split,) = index.agg(F.max("split")).first()
    start = 0
    stop = index.sparkSession.sparkContext.defaultParallelism
    while start <= (max_split or 0):
        yield index.filter(col("split").between(start, stop - 1))
        start, stop = stop, stop * _SHARD_BATCH_GROWTH


def _search_shard(
    shard: Shard,
    impacts: np.ndarray,
    block: _QueryBlock,
    weights: np.ndarray,
    k: int,
    thresholds: np.ndarray,
) -> pa.RecordBatch:
    postings = ImpactLists.sorted_from(
        len(shard.doc_ids), shard.sizes, shard.places, impacts
    )
    queries = zip(block.terms, thresholds, strict=True)
    results = [
        postings.top_k(terms, weights[terms], k, threshold)
        for terms, threshold in queries
    ]
    doc_indices, scores, _ = zip(*results, strict=True)
    return pa.record_batch(
        {
            "item_id": np.repeat(block.item_ids, list(map(len, doc_indices))),
            "doc_id": shard.doc_ids[np.concatenate(doc_indices)],
            "score": np.concatenate(scores),
        }
    )
