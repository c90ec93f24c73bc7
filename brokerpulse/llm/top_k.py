"""Exact top-k search by inner product, pruned from coarse to fine by ``segment_bounds``.

The coarsest resolution, a vector's outline, works on whole blocks. Queries and candidates are each
sorted into blocks of like outlines. A query first searches the most promising block, and is then
sent only to those whose outlines could reach its k-th score. A task searches one block of each
side; neither side is broadcast, so both may grow with the data.

Vectors that look like noise all have like outlines. Every query then meets every block.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    raise_error,
    sequence,
    transform,
    when,
)

from brokerpulse.llm.corpus import get_shuffle_partitions, with_rank
from brokerpulse.llm.segment_bounds import SCORE_LIMIT, SEGMENT_LENGTHS, search_block
from brokerpulse.llm.texts import list_array_to_matrix, run_offsets
from brokerpulse.operators.joins import union_all
from brokerpulse.operators.ranking import top_k_per_group
from brokerpulse.sources.scratch import materialize, staging

BLOCK_COMPONENTS = 1 << 20
# Neighbouring blocks share a box beyond this many, which bounds what tasks carry.
MAX_BOXES = 1024

_SUMMARY_SEGMENTS = 4
_SUMMARY_WIDTH = 2 * _SUMMARY_SEGMENTS
_TILE_KEYS = ["query_block", "block"]


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and the ``vector`` of ``floor(scale * x)``, as whole doubles of any size.

    Left out are rows with a null id or ``embedding``, or with a null or non-finite component. Other
    columns are ignored.
    """

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < float(1 << 53), floor(scaled)).otherwise(scaled)

    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    usable = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    vector = transform("embedding", whole)
    return usable.select(col("vec_id").cast("long"), vector.alias("vector"))


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs come from ``quantise``. A query never finds its own id, and ties go to the smaller
    id. A shorter vector counts as filled up with zeros. Repeated candidates each take a rank. A
    repeated query is answered once, and different vectors under one query id share one ranking.
    With no queries or no candidates the result is empty. Vectors may be of any size, but a score
    that is to be returned and does not fit 64 bits raises.

    Block sizes change no result. They allow for the longest vector, so one very long vector makes
    all blocks small.
    """

    def best(found: DataFrame) -> DataFrame:
        return top_k_per_group(
            found, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )

    with staging() as work:
        queries = materialize(queries.select("vec_id", "vector").distinct(), "queries")
        candidates = materialize(candidates.select("vec_id", "vector"), "candidates")
        (width,) = (
            union_all(queries, candidates)
            .selectExpr("greatest(max(size(vector)), 1)")
            .first()
        )
        per_block = max(block_components // width, 1)
        queries = _assign_blocks(queries, width, per_block, "query_block")
        count = candidates.count()
        cores = candidates.sparkSession.sparkContext.defaultParallelism
        per_block = min(per_block, count // cores + 1)
        candidates = _assign_blocks(candidates, width, per_block, "block")
        boxes = _Boxes.around(candidates, span=count // (per_block * MAX_BOXES) + 1)

        queries = queries.withColumn("first_block", boxes.likeliest_block("outline"))
        seeds = materialize(queries.withColumn("block", col("first_block")), "seeds")
        first = materialize(
            best(_search_tiles(seeds, candidates, k, segment_lengths)), "first"
        )
        bars = first.filter(col("rank") == k).selectExpr("query_id AS vec_id", "score")
        at_least = when(col("score") > -SCORE_LIMIT, col("score")).otherwise(-math.inf)
        barred = seeds.join(bars, "vec_id", "left").withColumn("at_least", at_least)
        in_reach = boxes.within_reach("outline", "at_least").alias("boxes")
        routes = materialize(barred.select("*", in_reach), "routes")
        asking = boxes.to_blocks(routes).filter("block != first_block")

        too_large = raise_error("a score among the best does not fit 64 bits")
        score = when(F.abs("score") == SCORE_LIMIT, too_large).otherwise(col("score"))
        found = best(
            union_all(first, _search_tiles(asking, candidates, k, segment_lengths))
        )
        checked = found.select("query_id", "rank", "vec_id", score.alias("score"))
        return work.keep(materialize(checked, "neighbours"))


@dataclass(frozen=True)
class _Boxes:
    """The lowest and highest outline in each run of ``span`` blocks, named by its first block."""

    span: int
    names: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(cls, candidates: DataFrame, span: int) -> "_Boxes":
        parts = [col("outline")[place] for place in range(_SUMMARY_WIDTH)]
        corners = [array(*map(extreme, parts)) for extreme in (F.min, F.max)]
        boxes = candidates.groupBy(expr(f"block - block % {span}")).agg(*corners)
        names, *corners = boxes.toArrow().columns
        return cls(
            span,
            names.to_numpy(),
            *[list_array_to_matrix(side, _SUMMARY_WIDTH) for side in corners],
        )

    def likeliest_block(self, outline: str) -> Column:
        @arrow_udf("int")
        def choose(outlines: pa.Array) -> pa.Array:
            promise = (
                list_array_to_matrix(outlines, _SUMMARY_WIDTH)
                @ (self.low + self.high).T
            )
            return pa.array(self.names[promise.argmax(axis=1)])

        return choose(outline) if len(self.names) else lit(0)

    def within_reach(self, outline: str, at_least: str) -> Column:
        @arrow_udf("array<int>")
        def choose(outlines: pa.Array, bars: pa.Array) -> pa.Array:
            own = list_array_to_matrix(outlines, _SUMMARY_WIDTH)
            bounds = np.maximum(own, 0) @ self.high.T + np.minimum(own, 0) @ self.low.T
            extent = np.linalg.norm(np.maximum(self.high, -self.low), axis=1)
            bounds += np.outer(1e-6 * np.linalg.norm(own, axis=1), extent)
            reached = bounds >= bars.to_numpy()[:, None]
            names = self.names[reached.nonzero()[1]]
            return pa.ListArray.from_arrays(run_offsets(reached.sum(axis=1)), names)

        return choose(outline, at_least)

    def to_blocks(self, routes: DataFrame) -> DataFrame:
        blocks = sequence("box", col("box") + self.span - 1)
        return routes.withColumn("box", explode("boxes")).withColumn(
            "block", explode(blocks)
        )


def _assign_blocks(rows: DataFrame, width: int, per_block: int, name: str) -> DataFrame:
    """Store the rows with their ``outline`` and a block, by length and then by direction."""
    length = math.ceil(width / _SUMMARY_SEGMENTS)
    statistics = []
    for first in range(1, length * _SUMMARY_SEGMENTS + 1, length):
        segment = f"slice(vector, {first}, {length})"
        mean = f"aggregate({segment}, 0D, (total, x) -> total + x) / sqrt({length})"
        squares = f"aggregate({segment}, 0D, (total, x) -> total + x * x)"
        statistics += [mean, f"sqrt(greatest({squares} - pow({mean}, 2), 0))"]
    outlined = rows.selectExpr("*", f"array({', '.join(statistics)}) AS outline")
    norm = "1 + sqrt(aggregate(outline, 0D, (total, x) -> total + x * x)) AS norm"
    directions = [
        f"transform(outline, x -> rint({steps} * x / norm))" for steps in (2, 8)
    ]
    position = f"struct(rint(log2(norm)), {', '.join(directions)}) AS position"
    placed = outlined.selectExpr("*", norm).selectExpr(*outlined.columns, position)
    # With the id in the order, the copies of one vector can be spread over several tasks.
    ranked = with_rank(materialize(placed, "outlines"), ["position", "vec_id"])
    return ranked.selectExpr(
        *outlined.columns, f"int((rank - 1) div {per_block}) AS {name}"
    )


def _search_tiles(
    asking: DataFrame, candidates: DataFrame, k: int, segment_lengths: Sequence[int]
) -> DataFrame:
    """A block of candidates is copied only for the blocks of queries that ask it."""

    def search(queries: pa.Table, offered: pa.Table) -> pa.Table:
        return search_block(queries, offered, k, segment_lengths)[0]

    def by_tile(rows: DataFrame) -> DataFrame:
        needed = [
            name for name in ("vec_id", "vector", "at_least") if name in rows.columns
        ]
        # Tiles cost far more than their size suggests, so adaptive execution must not merge them.
        return rows.select(*_TILE_KEYS, *needed).repartition(
            get_shuffle_partitions(rows), *_TILE_KEYS
        )

    tiles = asking.selectExpr(*[f"{name} AS {name}" for name in _TILE_KEYS]).distinct()
    sides = [
        by_tile(rows).groupBy(*_TILE_KEYS)
        for rows in (asking, candidates.join(tiles, "block"))
    ]
    return (
        sides[0]
        .cogroup(sides[1])
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
