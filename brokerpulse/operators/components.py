"""Connected components of a graph given as an edge list.

Edges always point from a node to one with a lower ID. Two steps alternate until every component is
a star around its lowest node, as in Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014): pointer jumping to the grandparent, and merging each node's outgoing edges. Neither step
adds edges, and the number of iterations is logarithmic in the length of the longest path.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from brokerpulse.operators.joins import join_lookup
from brokerpulse.sources.scratch import materialize, staging

LINK_SCHEMA = "node bigint, parent bigint"
MAX_LINKS_IN_MEMORY = 500_000

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the lowest node of its ``component``; that lowest node has no row.

    ``edges_df`` must have two non-null bigint columns.
    """
    with staging() as staging_area:
        forest_df = materialize(_merge_links_by_node(edges_df), "forest")
        while not _is_all_stars(forest_df):
            forest_df = materialize(
                _merge_links_by_node(_skip_to_grandparent(forest_df)), "forest"
            )
            staging_area.sweep(forest_df)
        return staging_area.keep(forest_df).withColumnRenamed("parent", "component")


def contract_to_stars(
    edge_batches: Iterable[np.ndarray], in_memory: int = MAX_LINKS_IN_MEMORY
) -> Iterator[pa.RecordBatch]:
    """Contract one task's edge arrays of shape (2, n) into stars with the same connectivity.

    Edges are processed in chunks of about ``in_memory``. The last-read node's edge is carried into
    the next chunk, so if the input is sorted by node, all of a node's edges are merged.
    """
    buffer = [np.empty((2, 0), np.int64)]
    edge_count = 0
    for batch in edge_batches:
        buffer.append(batch)
        edge_count += batch.shape[1]
        if edge_count >= in_memory:
            stars = _build_stars(np.hstack(buffer))
            carry_mask = stars[0] == batch[0, -1]
            yield pa.record_batch(list(stars[:, ~carry_mask]), ["node", "parent"])
            buffer, edge_count = [stars[:, carry_mask]], 0
    yield pa.record_batch(list(_build_stars(np.hstack(buffer))), ["node", "parent"])


def _build_stars(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parents]])[:, nodes[parents] != nodes]


def _skip_to_grandparent(edges_df: DataFrame) -> DataFrame:
    grandparents_df = (
        edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return join_lookup(edges_df, grandparents_df, ["parent"]).selectExpr(
        "node", "coalesce(grandparent, parent) AS parent"
    )


def _merge_links_by_node(edges_df: DataFrame) -> DataFrame:
    """Repartition edges by node and contract each partition into stars.

    Also contracting before the shuffle reduces even a high-degree node to one edge per chunk.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(np.stack(batch.columns) for batch in batches)

    partitioned_df = edges_df.mapInArrow(contract_partition, LINK_SCHEMA).repartition(
        "node"
    )
    return partitioned_df.sortWithinPartitions("node").mapInArrow(
        contract_partition, LINK_SCHEMA
    )


def _is_all_stars(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    is_unconverged = bool_or("has_parent") & (count("*") > 1)
    return (
        endpoints_df.groupBy("id")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
