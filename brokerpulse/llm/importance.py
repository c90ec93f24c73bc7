"""Drawing a sample of a corpus that looks like a target, by importance resampling.

A document's weight is the log ratio of its hashed word runs' probabilities in the target and in the
corpus. Adding Gumbel noise and taking the highest scores samples without replacement in proportion
to those ratios (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
All logarithms are kept as whole thousandths, so sums are exact in any order.

The corpus is never sorted. Counting jobs over the stored scores close in on the lowest one that is
drawn, and only the drawn rows are shuffled, to be ranked.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    count,
    count_if,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
)

from brokerpulse.llm.corpus import with_struct_fields, with_rank
from brokerpulse.llm.texts import to_struct_array, sum_runs, iter_text_blocks
from brokerpulse.llm.word_runs import WordNgrams
from brokerpulse.sources.scratch import materialize

# One job counts at every midpoint that this many halvings could come to.
BISECTIONS_PER_JOB = 4


@dataclass(frozen=True)
class ImportanceModel:
    """For each bucket of the ``runs``, what one run in it adds to a document's weight."""

    runs: WordNgrams
    gains: np.ndarray


def fit_importance(
    documents: DataFrame, target: DataFrame, runs: WordNgrams = WordNgrams()
) -> ImportanceModel:
    """Compare the runs in every ``text`` of both tables, with one more counted in each bucket.

    Repeated rows count each time, and a null text has no runs. Either table may be empty; all of
    its buckets are then equally likely.
    """
    in_corpus, in_target = (runs.count(rows) + 1 for rows in (documents, target))
    ratios = in_target * float(in_corpus.sum()) / (in_corpus * float(in_target.sum()))
    return ImportanceModel(
        runs, np.array([math.floor(1000 * math.log(x)) for x in ratios])
    )


def with_importance(documents: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add or replace ``n_words``, ``n_features`` and the ``weight`` of each row's whole ``text``.

    All three are 0 for a text that is null or has no word. Every row is answered alone.
    """

    @arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def importance(texts: pa.Array) -> pa.Array:
        by_block = [
            [
                (counts, sum_runs(model.gains[runs], counts))
                for runs, counts in model.runs.of(block)
            ]
            for block in iter_text_blocks(texts)
        ]
        counts, gains = np.concatenate(by_block, axis=-1).swapaxes(0, 1)
        return to_struct_array(
            n_words=counts[0], n_features=counts.sum(axis=0), weight=gains.sum(axis=0)
        )

    return with_struct_fields(documents, importance("text"))


def resample(
    weighted: DataFrame, percent: float, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Add or replace each row's noisy ``score``, and its ``rank`` from 1 if it is drawn, else null.

    Of the rows of ``with_importance`` that have ``min_words``, ``percent`` are drawn, rounded down.
    Equal scores go to the smaller ``doc_id``. Repeated rows get the same score and a rank each, so
    the cutoff may part them. A null ``doc_id`` has no score and takes no part. No rows give none.
    All columns are stored once, so leave out the texts unless they are wanted in the result.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    scored = weighted.drop("score", "rank").select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        (col("weight") + _gumbel_noise(seed)).alias("score"),
        ((col("n_words") >= min_words) & col("doc_id").isNotNull()).alias("takes_part"),
        monotonically_increasing_id().alias("serial"),
    )
    scored = materialize(scored, "scores")
    entrants = scored.filter("takes_part")
    order = [-col("score"), col("doc_id"), col("serial")]
    size = Fraction(str(percent)) * entrants.count() // 100
    is_drawn = col("takes_part") & bottom_k_condition(entrants, order, size)
    undrawn = scored.filter(~is_drawn).withColumn("rank", lit(None).cast("long"))
    ranked = with_rank(scored.filter(is_drawn), order)
    return ranked.unionByName(undrawn).select("row.*", "score", "rank")


def bottom_k_condition(rows: DataFrame, order: Sequence[Column], size: int) -> Column:
    """The condition that holds for the first ``size`` of the stored rows, found by counting alone.

    The ``order`` is ascending, by integers without nulls that together tell all rows apart.
    """
    if not size:
        return lit(False)
    value, *ties = order
    low, high, through_high = rows.agg(F.min(value), F.max(value), count("*")).first()
    below_low, parts = 0, 2**BISECTIONS_PER_JOB
    while low < high and through_high > size:
        cuts = sorted({low + (high - low) * part // parts for part in range(1, parts)})
        counts = rows.agg(*[count_if(value <= cut) for cut in cuts]).first()
        for cut, reached in zip(cuts, counts, strict=True):
            if reached >= size:
                high, through_high = cut, reached
                break
            low, below_low = cut + 1, reached
    if through_high <= size:
        return value <= high
    is_tied = value == high
    return (value < high) | (
        is_tied & bottom_k_condition(rows.filter(is_tied), ties, size - below_low)
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return floor(-1000 * log(-log(uniform)))
