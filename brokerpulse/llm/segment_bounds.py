"""Top-k inner product search over a block of integer vectors, pruned with segment statistics.

Split two vectors into segments of ``n`` components. Their squared distance is at least
``n * sum((mean_x - mean_y)**2 + (std_x - std_y)**2)``, and shorter segments tighten the
bound (Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding", 2012).
Scaled by ``sqrt(n)``, these statistics have the same norm as the original vector. It follows that
the inner product of the statistics is an upper bound on the inner product of the vectors.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_LENGTHS = (16, 4)
# Scores are clamped to [-SCORE_LIMIT, SCORE_LIMIT].
SCORE_LIMIT = 2**63 - 1

# Integer sums of products below this limit are exact in float64.
_FLOAT64_EXACT_LIMIT = float(1 << 52)
_VECTORS_PER_BATCH = 256
_NO_SCORE = -SCORE_LIMIT - 1


def search_block(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    segment_lengths: Sequence[int],
) -> tuple[pa.Table, int]:
    """Return the top ``k`` candidates per query and the number of pairs not pruned by the bounds.

    An optional ``at_least`` column in ``query_table`` sets the minimum score to search for.
    """
    max_dim = max(
        _lengths(query_table).max(initial=1), _lengths(candidate_table).max(initial=1)
    )
    width = max_dim + -max_dim % math.lcm(*segment_lengths)
    queries = _VectorBlock(query_table, width, segment_lengths)
    # Sort by id so that later candidates must score strictly higher and ties can be pruned.
    candidates = _VectorBlock(candidate_table.sort_by("vec_id"), width, segment_lengths)
    scores = np.full((len(query_table), k), _NO_SCORE)
    vec_ids = np.zeros((len(query_table), k), np.int64)
    thresholds = np.full(len(query_table), -np.inf)
    if "at_least" in query_table.column_names:
        thresholds[:] = query_table["at_least"]
    n_unpruned = 0
    for columns in _batch_indices(len(candidate_table)):
        for rows in _batch_indices(len(query_table)):
            row_idx, col_idx, products, count = _filter_candidate_pairs(
                queries, rows, candidates, columns, thresholds, k
            )
            exact_scores = _compute_exact_scores(
                queries, row_idx, candidates, col_idx, products
            )
            _merge_top_k(
                scores, vec_ids, row_idx, exact_scores, candidates.ids[col_idx]
            )
            full_rows = rows[scores[rows, -1] > _NO_SCORE]
            thresholds[full_rows] = np.maximum(
                thresholds[full_rows], scores[full_rows, -1] + 1.0
            )
            n_unpruned += count
    valid = scores > _NO_SCORE
    query_ids = np.repeat(queries.ids, valid.sum(axis=1))
    top_k = pa.table(
        {"query_id": query_ids, "vec_id": vec_ids[valid], "score": scores[valid]}
    )
    return top_k, n_unpruned


class _VectorBlock:
    """A block of vectors, with their segment statistics at each resolution."""

    def __init__(self, rows: pa.Table, width: int, segment_lengths: Sequence[int]):
        self.ids = rows["vec_id"].to_numpy()
        self.values = np.zeros((len(rows), width))
        self.values[np.arange(width) < _lengths(rows)[:, None]] = pc.list_flatten(
            rows["vector"]
        )
        self.norms = np.linalg.norm(self.values, axis=1)
        self.statistics = []
        for length in segment_lengths:
            segments = self.values.reshape(len(rows), width // length, length)
            moments = np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            self.statistics.append(math.sqrt(length) * moments)


def _filter_candidate_pairs(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Prune pairs that cannot reach their query's score threshold or top ``k``.

    Return the query indices, candidate indices and inner products of the remaining pairs, plus the
    number of pairs that passed the segment bounds. Vectors with no remaining pair are dropped after
    each resolution, so later steps skip them.
    """
    tolerance = 1e-9 * queries.norms[rows, None] * candidates.norms[columns].max()
    active = queries.ids[rows, None] != candidates.ids[columns]
    for query_stats, cand_stats in zip(
        queries.statistics, candidates.statistics, strict=True
    ):
        active &= (
            query_stats[rows] @ cand_stats[columns].T
            >= thresholds[rows, None] - tolerance
        )
        row_mask = active.any(axis=1)
        column_mask = active.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        tolerance = tolerance[row_mask]
        active = active[row_mask].compress(column_mask, axis=1)
    n_unpruned = np.count_nonzero(active)
    products = queries.values[rows] @ candidates.values[columns].T
    active &= products >= thresholds[rows, None] - tolerance
    if np.count_nonzero(active) > k * len(rows):
        kth_best = np.partition(np.where(active, products, -np.inf), -k)[:, [-k]]
        active &= products >= kth_best - 2 * tolerance
    row_idx, col_idx = np.unravel_index(np.flatnonzero(active), active.shape)
    return rows[row_idx], columns[col_idx], products[row_idx, col_idx], n_unpruned


def _compute_exact_scores(
    queries: _VectorBlock,
    row_idx: np.ndarray,
    candidates: _VectorBlock,
    col_idx: np.ndarray,
    products: np.ndarray,
) -> np.ndarray:
    """Return int64 scores, recomputing with Python integers where float64 may lose precision."""
    may_be_inexact = (
        queries.norms[row_idx] * candidates.norms[col_idx] >= _FLOAT64_EXACT_LIMIT
    )
    scores = np.where(may_be_inexact, 0, products).astype(np.int64)
    for i in np.flatnonzero(may_be_inexact):
        pairs = zip(
            queries.values[row_idx[i]], candidates.values[col_idx[i]], strict=True
        )
        scores[i] = min(
            max(sum(int(x) * int(y) for x, y in pairs), -SCORE_LIMIT), SCORE_LIMIT
        )
    return scores


def _merge_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    row_idx: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge new results into each query's sorted top-k arrays in place."""
    updated_rows = np.unique(row_idx)
    k = top_scores.shape[1]
    row_idx = np.concatenate([np.repeat(updated_rows, k), row_idx])
    scores = np.concatenate([top_scores[updated_rows].ravel(), scores])
    ids = np.concatenate([top_ids[updated_rows].ravel(), ids])
    order = np.lexsort((ids, ~scores, row_idx))
    selected = order[row_idx[order].searchsorted(updated_rows)[:, None] + np.arange(k)]
    top_scores[updated_rows], top_ids[updated_rows] = scores[selected], ids[selected]


def _lengths(rows: pa.Table) -> np.ndarray:
    return pc.list_value_length(rows["vector"]).to_numpy()


def _batch_indices(count: int) -> list[np.ndarray]:
    starts = range(0, count, _VECTORS_PER_BATCH)
    return [
        np.arange(start, min(start + _VECTORS_PER_BATCH, count)) for start in starts
    ]
