"""Mixing a corpus to target weights when documents belong to domains only with some probability.

A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` is expected to give each
domain ``r * t * p`` tokens. The rates minimise the squared misses of these totals, each divided by
the domain's size, by projected gradient descent between 0 and a greatest rate.

A step moves every rate by the dot product of the document's posterior with one short vector. So a
rate follows from the posterior and the list of steps, and no pass needs to store or shuffle rates:
it scans two columns, and sums the totals for several trial steps at once.

Where domains overlap, the plain gradient zigzags, and each of its steps costs a pass. Most trials
therefore precondition it by the overlap among the documents that are still free to move.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    zip_with,
)

from brokerpulse.llm.corpus import deterministic_uniform, with_struct_fields
from brokerpulse.llm.texts import list_array_to_matrix

# Shares of the training tokens: clean text by language, and a little of the rest for robustness.
TARGET_WEIGHTS = {"en": 52, "de": 16, "fr": 16, "es": 10, "low_quality": 5, "toxic": 1}
# No domain is planned at over this many times its present share, unless rates may be higher still.
MAX_BOOST = 4.0
MAX_STEPS = 50
TOLERANCE = 1e-3

# As posteriors add up to 1, a plain step of length 1 never overshoots. The others are a search.
_GRADIENT_STEP_SIZES = (1, 2, 4, 16)
_PRECONDITIONED_STEP_SIZES = (0.5, 1, 2)
_DAMPINGS = (1e-1, 1e-2, 1e-3, 1e-6)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fitted rates, with three token totals for each of the ``domains``.

    ``wanted`` is what its weight asks for, ``target`` what was planned in view of what the domains
    can give, and ``expected`` what the rates yield.
    """

    domains: Sequence[str]
    wanted: np.ndarray
    target: np.ndarray
    expected: np.ndarray
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = np.full(len(posteriors), min(1.0, self.max_rate))
        for step in self.steps:
            rates = np.clip(rates + posteriors @ step, 0, self.max_rate)
        return rates

    def shortfalls(self, tolerance: float = 0.01) -> dict[str, float]:
        """The domains that get less than is ``wanted``, with the part of it that they lack."""
        totals = zip(
            self.domains, self.expected.tolist(), self.wanted.tolist(), strict=True
        )
        return {
            name: 1 - got / due
            for name, got, due in totals
            if got < (1 - tolerance) * due
        }


def fit_mixture(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float] = TARGET_WEIGHTS,
    max_rate: float = 4.0,
    token_budget: float | None = None,
) -> Mixture:
    """Fit rates to all rows of ``with_memberships``, which should be stored, as each step scans it.

    A domain without a weight keeps its present share, and the others divide the rest by weight. A
    weight for a domain without tokens is ignored. Shares are of ``token_budget``, by default the
    corpus's size. A scarce domain never shrinks the others: what it is asked for beyond
    ``MAX_BOOST`` goes to them, and its rates stop at ``max_rate``. Where targets cannot all be met,
    the result is the nearest mixture, and its ``shortfalls`` are logged. With no tokens or domains,
    rates are 1.
    """
    if max_rate <= 0 or min(weights.values(), default=0) < 0:
        raise ValueError("max_rate must be positive, and no weight negative")
    memberships = memberships.select("n_tokens", "posterior")
    nothing = np.zeros(len(domains))
    mixture = Mixture(domains, nothing, nothing, nothing, max_rate)
    (expected,), (overlap,) = _evaluate_steps(memberships, mixture, nothing[None])
    sizes = expected / min(1.0, max_rate)
    if not sizes.any():
        return mixture
    token_budget = sizes.sum() if token_budget is None else token_budget
    shares = _target_shares(domains, sizes, weights)
    planned = _cap_and_redistribute(
        shares, max(MAX_BOOST, max_rate) * sizes / sizes.sum()
    )
    target = np.minimum(token_budget * planned, max_rate * sizes)
    mixture = replace(
        mixture, wanted=token_budget * shares, target=target, expected=expected
    )
    sizes = np.maximum(sizes, 1)

    def loss(totals: np.ndarray) -> np.ndarray:
        return np.sum((mixture.target - totals) ** 2 / sizes, axis=-1)

    for _ in range(MAX_STEPS):
        missing = mixture.target - mixture.expected
        if np.all(
            np.abs(missing)
            <= TOLERANCE * np.maximum(mixture.target, token_budget / 100)
        ):
            break
        trials = _candidate_steps(missing, sizes, overlap)
        outcomes, overlaps = _evaluate_steps(memberships, mixture, trials)
        best = loss(outcomes).argmin()
        if loss(outcomes[best]) > (1 - TOLERANCE) * loss(mixture.expected):
            break
        mixture = replace(
            mixture, expected=outcomes[best], steps=(*mixture.steps, trials[best])
        )
        overlap = overlaps[best]
    for domain, lacking in mixture.shortfalls().items():
        _log.warning(
            "the mixture lacks %.0f%% of the tokens wanted of %s", 100 * lacking, domain
        )
    return mixture


def with_copy_counts(
    memberships: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add or replace each row's ``rate``, and ``copies``: that rate rounded up or down by lot.

    The lot depends on ``seed``, ``doc_id`` and ``posterior``, so every run draws the same copies,
    and repeated rows share their fate.
    """
    rate = lit(min(1.0, mixture.max_rate))
    if mixture.steps:
        steps = array(*map(lit, mixture.steps))
        rate = aggregate(steps, rate, partial(_apply_rate_step, mixture.max_rate))
    rated = with_struct_fields(
        memberships, struct(F.round(rate, 9).cast("double").alias("rate"))
    )
    lot = deterministic_uniform(f"mixing {seed}", "doc_id", "posterior")
    return rated.withColumn("copies", floor(col("rate") + lot).cast("int"))


def replicate_rows(rows: DataFrame) -> DataFrame:
    """Each row as many times as its ``copies`` says, without that column. Null is 0."""
    return rows.select(inline(array_repeat(struct("*"), col("copies")))).drop("copies")


def _apply_rate_step(max_rate: float, rate: Column, step: Column) -> Column:
    """One step of ``Mixture.rates`` as an expression, so that applying rates needs no Python."""
    moved = aggregate(
        zip_with("posterior", step, lambda x, y: x * y), rate, lambda x, y: x + y
    )
    return least(greatest(moved, lit(0.0)), lit(float(max_rate)))


def _target_shares(
    domains: Sequence[str], sizes: np.ndarray, weights: Mapping[str, float]
) -> np.ndarray:
    shares = sizes / sizes.sum()
    named = [place for place in np.flatnonzero(sizes) if domains[place] in weights]
    wanted = np.array([weights[domains[place]] for place in named], float)
    shares[named] = shares[named].sum() * wanted / (wanted.sum() or 1)
    if not shares.any():
        raise ValueError("every domain that has tokens has the weight 0")
    return shares / shares.sum()


def _cap_and_redistribute(shares: np.ndarray, ceilings: np.ndarray) -> np.ndarray:
    """Cut shares to their ceilings, and pass the rest on to the others in their proportions."""
    capped = np.zeros(len(shares), bool)
    scaled = shares
    while (scaled > ceilings).any():
        capped |= scaled > ceilings
        factor = (1 - ceilings[capped].sum()) / (shares[~capped].sum() or 1)
        scaled = np.where(capped, ceilings, factor * shares)
    return scaled


def _candidate_steps(
    missing: np.ndarray, sizes: np.ndarray, overlap: np.ndarray
) -> np.ndarray:
    """The plain gradient at several lengths, then the gradient scaled by the ``overlap``."""
    scaled = [
        np.linalg.solve(overlap + damping * np.diag(sizes), missing)
        for damping in _DAMPINGS
    ]
    plain = np.outer(_GRADIENT_STEP_SIZES, missing / sizes)
    return np.vstack(
        [plain, *(np.outer(_PRECONDITIONED_STEP_SIZES, step) for step in scaled)]
    )


def _evaluate_steps(
    memberships: DataFrame, mixture: Mixture, trials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each trial step, if it were taken next: each domain's expected tokens, and the overlap.

    The overlap of two domains sums tokens times both posteriors, over the documents whose rate the
    step does not push past a bound.
    """
    width = len(mixture.domains)
    shape = (len(trials), 1 + width, width)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            posteriors = list_array_to_matrix(batch["posterior"], width)
            tokens = batch["n_tokens"].to_numpy()
            stepped = mixture.rates(posteriors) + trials @ posteriors.T
            for total, unbounded in zip(totals, stepped, strict=True):
                rates = np.clip(unbounded, 0, mixture.max_rate)
                total[0] += rates * tokens @ posteriors
                total[1:] += posteriors.T * (tokens * (rates == unbounded)) @ posteriors
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    partial = memberships.mapInArrow(add_up, "cell bigint, total double")
    cells, sums = partial.groupBy("cell").sum("total").toArrow().columns
    # Rounded to single precision, the sums do not depend on the order in which tasks add up.
    rounded = sums.to_numpy().astype(np.float32)
    totals = np.bincount(cells.to_numpy(), rounded, np.prod(shape)).reshape(shape)
    return totals[:, 0], totals[:, 1:]
