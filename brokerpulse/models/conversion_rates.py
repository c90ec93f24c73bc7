"""Broker conversion rates smoothed by hierarchical shrinkage.

A broker's rate is shrunk toward that of its peers, the other brokers of its advisor, and the peer
rate toward the sector's. Each prior strength is a pseudo-count of quotes, so its effect fades as
history grows. The two strengths are tuned to predict the last month of the history from the rest.

Pooled counts use each broker's effective sample size, as in a beta-binomial model: the more
correlated a broker's quotes are, the less each adds. This keeps large brokers from dominating.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from brokerpulse.functions.months import month_start
from brokerpulse.functions.numbers import COUNT, sum_where
from brokerpulse.operators.joins import join_lookup
from brokerpulse.plans.attainment.targets import TARGET_SECTORS
from brokerpulse.plans.network import folded
from brokerpulse.sources.scratch import materialize

# Candidate prior strengths, in quotes, for broker-to-peer and peer-to-sector shrinkage.
PEER_PRIOR_STRENGTHS = (4, 8, 16, 32, 64, 256)
SECTOR_PRIOR_STRENGTHS = (100, 1000, 100_000)

# "known" is all history, and "early" is the history without its last month.
_SPAN_BY_COUNT_COLUMN = {
    f"{span}_{count}": span
    for span in ("known", "early")
    for count in ("quotes", "proposals")
}


def estimate_smoothed_rates(quotes: DataFrame, month: date) -> DataFrame:
    """Estimate a rate from history for each broker and target sector with quotes in ``month``."""
    counts = materialize(_broker_counts(quotes, month), "brokers")
    contributions = {
        f"lent_{name}": _pool_contribution(name, span)
        for name, span in _SPAN_BY_COUNT_COLUMN.items()
    }
    brokers = counts.withColumn(
        "likeness", lit(_intraclass_correlation(counts))
    ).withColumns(contributions)
    pooled = brokers
    for pool, keys in {
        "advisor": ["sector", "advisor_id"],
        "sector": ["sector"],
    }.items():
        pool_sums = [
            F.sum(f"lent_{name}").alias(f"{pool}_{name}")
            for name in _SPAN_BY_COUNT_COLUMN
        ]
        pooled = join_lookup(pooled, brokers.groupBy(*keys).agg(*pool_sums), keys)
    rate = _rate("known", *_select_prior_strengths(pooled))
    return pooled.filter("quotes_net > 0").selectExpr(
        "broker_id", "sector", "quotes_net", "proposals_total", f"{rate} AS rate"
    )


def _broker_counts(quotes: DataFrame, month: date) -> DataFrame:
    ref_month = col("ref_month")
    span_filters = {
        ("quotes_net", "proposals_total"): f"ref_month = DATE '{month}'",
        ("known_quotes", "known_proposals"): f"ref_month < DATE '{month}'",
        (
            "early_quotes",
            "early_proposals",
        ): f"ref_month < DATE '{month_start(month, -1)}'",
    }
    counts = [
        sum_where(condition, measure, COUNT).alias(name)
        for names, condition in span_filters.items()
        for name, measure in zip(names, ("quotes_net", "proposals_total"), strict=True)
    ]
    last_advisor = F.max(when(ref_month < month, struct("ref_month", "advisor_id")))[
        "advisor_id"
    ]
    return (
        folded(quotes)
        .filter(
            col("sector").isin(*TARGET_SECTORS)
            & (ref_month <= month)
            & isnotnull("broker_id")
        )
        .filter("quotes_net > 0 AND proposals_total BETWEEN 0 AND quotes_net")
        .groupBy("broker_id", "sector")
        .agg(last_advisor.alias("advisor_id"), *counts)
    )


def _intraclass_correlation(counts: DataFrame) -> float:
    """Estimate the correlation between two quotes of one broker by the method of moments.

    Brokers are weighted equally. The estimate is floored at 1 / brokers, the effect of a single
    broker, because anything smaller is indistinguishable from zero.
    """
    broker_rate = "double(known_proposals) / known_quotes"
    moments = (
        counts.filter("known_quotes > 1")
        .groupBy("sector")
        .agg(
            F.count("*").alias("brokers"),
            expr(f"avg({broker_rate}) AS once"),
            expr(
                f"avg({broker_rate} * (known_proposals - 1) / (known_quotes - 1)) AS twice"
            ),
        )
    )
    estimate = "try_divide(sum(brokers * (twice - once * once)), sum(brokers * once * (1 - once)))"
    return moments.selectExpr(
        f"greatest(round({estimate}, 6), 1 / sum(brokers), 0)"
    ).first()[0]


def _effective_count_sql(count_col: str, quotes_col: str) -> str:
    """Return SQL that divides a count by the design effect of one broker's correlated quotes."""
    return f"{count_col} / (1 + likeness * greatest({quotes_col} - 1, 0))"


def _pool_contribution(count_col: str, span: str) -> Column:
    """Return a broker's effective count, cast to decimal so that pooled sums are exact."""
    return expr(_effective_count_sql(count_col, f"{span}_quotes")).cast("decimal(18,3)")


def _select_prior_strengths(pooled: DataFrame) -> tuple[int, int]:
    candidates = list(product(PEER_PRIOR_STRENGTHS, SECTOR_PRIOR_STRENGTHS))
    last_month = pooled.selectExpr(
        "*",
        "known_quotes - early_quotes AS made",
        "known_proposals - early_proposals AS converted",
    ).filter("made > 0")
    weight = _effective_count_sql("made", "made")
    errors = [
        f"coalesce(sum({weight} * pow({_rate('early', *strengths)} - converted / made, 2)), 0)"
        for strengths in candidates
    ]
    _, best = min(zip(last_month.selectExpr(*errors).first(), candidates, strict=True))
    return best


def _rate(span: str, peer_strength: int, sector_strength: int) -> str:
    """Return SQL for the smoothed rate. The sector rate is never 0 or 1, so neither is the result."""
    quotes = f"{span}_quotes"
    proposals = f"{span}_proposals"

    def peer_total(count_col: str) -> str:
        return f"coalesce(advisor_{count_col} - lent_{count_col}, 0)"

    def shrink(successes: str, trials: str, prior: str, strength: int) -> str:
        return f"(({successes} + {strength} * {prior}) / ({trials} + {strength}))"

    sector_rate = shrink(f"sector_{proposals}", f"sector_{quotes}", "0.5D", 2)
    peer_rate = shrink(
        peer_total(proposals), peer_total(quotes), sector_rate, sector_strength
    )
    return shrink(proposals, quotes, peer_rate, peer_strength)
