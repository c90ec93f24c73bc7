"""Bin packing by linear grouping, planned from a histogram of lengths.

Follows Fernandez de la Vega and Lueker (1981): large lengths are sorted into equal-count groups and
rounded up to the group maximum. For those few sizes, a linear program chooses how often to use each
configuration, using column generation (Gilmore and Gomory, 1961). Actual lengths then replace the
rounded ones, and small pieces are added by best-fit decreasing. Finally, underfilled sequences are
repacked to recover the space lost to rounding.

Identical sequences are planned together, so time and memory depend on capacity, not corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

GROUPS = 256
SMALL_SHARE = 1 / 4

# The LP solver stops when no configuration could reduce the sequence count by this fraction.
_TOLERANCE = 1e-4
# Every simplex iterate is a feasible packing, so this limit only guards against cycling.
_PIVOTS_PER_SIZE = 200


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences: ``runs`` of (length, repeats) and ``free`` space."""

    free: int
    runs: tuple[tuple[int, int], ...]
    count: int


def plan_sequences(
    histogram: np.ndarray, groups: int = GROUPS, small_share: float = SMALL_SHARE
) -> list[Pattern]:
    """Plan sequences with exactly ``histogram[n]`` slots of each length ``n``.

    The last index is the capacity. Lengths up to ``small_share`` of the capacity count as small.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)[::-1]
    large = lengths[(lengths > small_share * capacity) & (lengths < capacity)]
    patterns = (
        _pack_large(large, histogram[large], capacity, groups) if len(large) else []
    )
    initial_plan = _pack_best_fit_decreasing(
        patterns, _remaining_histogram(histogram, patterns)
    )
    return _repack_underfilled(initial_plan, histogram, small_share * capacity)


def _remaining_histogram(
    histogram: np.ndarray, patterns: Iterable[Pattern]
) -> np.ndarray:
    remaining = histogram.copy()
    for pattern in patterns:
        for length, repeats in pattern.runs:
            remaining[length] -= repeats * pattern.count
    return remaining


def _count_sequences(patterns: Iterable[Pattern]) -> int:
    return sum(pattern.count for pattern in patterns)


def _repack_underfilled(
    patterns: list[Pattern], histogram: np.ndarray, small_limit: float
) -> list[Pattern]:
    """Repack progressively fuller sequences, keeping each result that lowers the sequence count.

    Sequences with no piece over ``small_limit`` are always repacked, since small pieces fill the
    gaps. Stops once total free space is below the capacity, as no sequence can then be eliminated.
    """
    capacity = len(histogram) - 1
    free_limit = capacity // 2
    while (
        free_limit
        and sum(pattern.free * pattern.count for pattern in patterns) >= capacity
    ):
        with_large = (
            pattern for pattern in patterns if max(pattern.runs)[0] > small_limit
        )
        retained = [pattern for pattern in with_large if pattern.free < free_limit]
        patterns = min(
            patterns,
            _pack_best_fit_decreasing(
                retained, _remaining_histogram(histogram, retained)
            ),
            key=_count_sequences,
        )
        free_limit //= 2
    return patterns


def _pack_large(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, groups: int
) -> list[Pattern]:
    """Pack large pieces, ranked by descending length so each rounded size covers a rank range."""
    ends = np.cumsum(counts)

    def length_at(ranks: np.ndarray) -> np.ndarray:
        return lengths[ends.searchsorted(ranks, side="right")]

    group_starts = np.arange(0, ends[-1], -(-ends[-1] // groups))
    next_rank = group_starts[np.diff(length_at(group_starts), prepend=0) != 0]
    sizes = length_at(next_rank)
    stop_rank = np.append(next_rank[1:], ends[-1])
    configurations, usage = solve_configuration_lp(
        sizes, stop_rank - next_rank, capacity
    )

    patterns = []
    for configuration, lp_count in zip(configurations, usage, strict=True):
        used = np.flatnonzero(configuration)
        count = int(
            min(lp_count, *(stop_rank - next_rank)[used] // configuration[used])
        )
        if count < 1:
            continue
        # Assign each slot in the configuration the next ``count`` ranks of its size.
        slot_ranks = np.hstack(
            [next_rank[i] + count * np.arange(configuration[i]) for i in used]
        )
        next_rank += count * configuration
        breakpoints = np.unique(np.clip(ends - slot_ranks[:, None], 0, count))
        for start, stop in pairwise(np.union1d(0, breakpoints).tolist()):
            actual_lengths = length_at(slot_ranks + start).tolist()
            runs = tuple(Counter(actual_lengths).items())
            patterns.append(Pattern(capacity - sum(actual_lengths), runs, stop - start))
    return patterns


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the configuration LP, minimising the number of sequences needed to meet ``demand``.

    Returns the configurations as rows of counts per size, and the fractional usage of each.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demand slightly, since equal demands cause ties in the simplex ratio test.
    usage = inverse @ (
        demand + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    )
    duals = inverse.sum(axis=0)
    candidates = basis.astype(float)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        values = candidates @ duals
        if values.max() <= 1 + _TOLERANCE:
            candidates = _solve_pricing_knapsack(sizes, duals, capacity)
            values = candidates @ duals
            if values.max() <= 1 + _TOLERANCE:
                break
        entering = candidates[values.argmax()]
        direction = inverse @ entering
        eligible = np.flatnonzero(direction > 1e-7)
        leaving = eligible[np.argmin(usage[eligible] / direction[eligible])]
        step = usage[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        usage -= step * direction
        inverse -= np.outer(direction, pivot_row)
        duals += (1 - values.max()) * pivot_row
        basis[leaving], usage[leaving], inverse[leaving] = entering, step, pivot_row
    return basis, usage + 0.01


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        options = np.where(remaining >= 0, value[remaining] + duals, 0)
        value[capacities] = options.max(axis=1, initial=0)
        choice[capacities] = np.where(value[capacities] > 0, options.argmax(axis=1), -1)
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(choice[capacities] >= 0)):
        added = choice[capacities[active]]
        configurations[active, added] += 1
        capacities[active] -= sizes[added]
    return configurations


def _pack_best_fit_decreasing(
    patterns: list[Pattern], histogram: np.ndarray
) -> list[Pattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one."""
    capacity = len(histogram) - 1
    patterns = sorted(patterns)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            idx = bisect_left(patterns, length, key=lambda pattern: pattern.free)
            free, runs, count = (
                patterns.pop(idx) if idx < len(patterns) else (capacity, (), None)
            )
            repeats = min(free // length, remaining)
            n_filled = min(remaining // repeats, count or remaining)
            insort(
                patterns,
                Pattern(free - repeats * length, (*runs, (length, repeats)), n_filled),
            )
            if count and n_filled < count:
                insort(patterns, Pattern(free, runs, count - n_filled))
            remaining -= repeats * n_filled
    return patterns
