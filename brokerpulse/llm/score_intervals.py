"""Top-k by sorted access only: the No Random Access algorithm of Fagin, Lotem and Naor (2001).

Each term's posting list is scanned in descending impact order. A document's accumulated score is
its lower bound. Each list in which it has not yet appeared can add at most that list's next impact,
which gives its upper bound. Documents are never looked up in a list.
"""

from dataclasses import dataclass

import numpy as np

from brokerpulse.llm.texts import ranges, run_offsets

# Score bounds are first updated after this many postings per list, then at growing intervals.
_FIRST_STEP = 16
_STEP_GROWTH = 3


@dataclass(frozen=True)
class ImpactLists:
    """Concatenated posting lists, each sorted by descending impact.

    ``impacts`` ends with a sentinel so that lookahead stays in bounds.
    """

    documents: int
    starts: np.ndarray
    places: np.ndarray
    impacts: np.ndarray

    @classmethod
    def sorted_from(
        cls,
        n_documents: int,
        sizes: np.ndarray,
        doc_indices: np.ndarray,
        impacts: np.ndarray,
    ) -> "ImpactLists":
        list_ids = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(list_ids * (impacts.max(initial=0) + 1) - impacts)
        return cls(
            n_documents,
            run_offsets(sizes),
            doc_indices[order],
            np.append(impacts[order], 0),
        )

    def top_k(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, at_least: int = 1
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` document indices, their exact scores and the count of postings read.

        A score is the sum of weight times impact over ``list_ids``. Documents scoring below
        ``at_least`` are excluded, and ties go to the lower index. The scan continues until every
        remaining candidate has an exact score.
        """
        cursors = self.starts[list_ids]
        ends = self.starts[list_ids + 1]
        lower = np.zeros(self.documents, np.int64)
        is_candidate = np.ones(self.documents, bool)
        seen_lists, seen_docs = np.empty((2, 0), np.int64)
        is_active, step = cursors < ends, _FIRST_STEP
        while is_active.any():
            n_read = np.minimum(ends - cursors, step) * is_active
            batch = ranges(cursors, n_read)
            batch_lists = np.repeat(np.arange(len(list_ids)), n_read)
            mask = is_candidate[self.places[batch]]
            batch = batch[mask]
            batch_lists = batch_lists[mask]
            np.add.at(
                lower, self.places[batch], weights[batch_lists] * self.impacts[batch]
            )
            seen_lists = np.append(seen_lists, batch_lists)
            seen_docs = np.append(seen_docs, self.places[batch])
            cursors = cursors + n_read
            step = step * _STEP_GROWTH

            next_gain = np.where(cursors < ends, weights * self.impacts[cursors], 0)
            upper = lower + next_gain.sum()
            np.subtract.at(upper, seen_docs, next_gain[seen_lists])
            is_candidate &= upper >= at_least
            _prune_candidates(is_candidate, lower, upper, k)

            mask = is_candidate[seen_docs]
            seen_lists = seen_lists[mask]
            seen_docs = seen_docs[mask]
            seen_counts = np.bincount(seen_lists, minlength=len(list_ids))
            is_active = (next_gain > 0) & (seen_counts < np.count_nonzero(is_candidate))
        top_docs = np.flatnonzero(is_candidate & (lower >= at_least))
        return top_docs, lower[top_docs], int((cursors - self.starts[list_ids]).sum())


def _prune_candidates(
    is_candidate: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
) -> None:
    """Prune, in place, candidates whose upper bound ranks below ``k`` others' lower bounds."""
    candidates = np.flatnonzero(is_candidate)
    if len(candidates) > k:
        min_scores = lower[candidates]
        threshold = np.partition(min_scores, -k)[-k]
        kth_doc = candidates[min_scores == threshold][
            k - 1 - np.count_nonzero(min_scores > threshold)
        ]
        is_candidate[candidates] = upper[candidates] >= threshold + (
            candidates > kth_doc
        )
