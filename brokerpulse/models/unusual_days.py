"""Detect anomalies in each broker's daily quote volume: spikes, drops and inactive runs.

A broker's baseline is the median over its business days with quotes, and its spread is their median
absolute deviation (MAD), so both are robust to outliers. Both are computed on square roots of the
counts, which stabilizes the variance across small and large brokers.

A run of business days without quotes is scored against the broker's quoting rate outside that run,
so a long outage cannot bias its own baseline. Every broker is scored: sparse histories are smoothed
with a network-wide prior worth a few days of data.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    median,
    sqrt,
    when,
)

from brokerpulse.functions.dates import count_days, is_business_day, next_business_day
from brokerpulse.functions.numbers import COUNT, sum_measures
from brokerpulse.operators.joins import union_all
from brokerpulse.sources.scratch import materialize

# Weight of the network-wide prior, in days added to each broker's history.
PEER_PRIOR_DAYS = 2

# Standard deviation of the square root of a Poisson count, and the MAD-to-stddev scale factor.
_NOISE_STDDEV = 0.5
_MAD_TO_STDDEV = 1.4826


def detect_unusual_days(
    quotes_df: DataFrame,
    holidays: Collection[date],
    as_of: date,
    threshold: float = 4.0,
    max_probability: float = 0.02,
) -> DataFrame:
    """Return each broker's anomalies from its first day in the feed through ``as_of``.

    A ``flood`` is any day at least ``threshold`` spreads above the baseline, and a ``slump`` is a
    business day at least that far below it. A run of business days without quotes is reported as
    one ``slump``, dated by its first day and with its length in ``days``, if the probability of
    such a long run anywhere in the broker's history is at most ``max_probability``.
    """
    daily_df = _with_baseline(
        materialize(_daily_sums(quotes_df, holidays, as_of), "days")
    )
    score = F.expr("(signum(effort_total) * sqrt(abs(effort_total)) - normal) / spread")
    is_slump = isnotnull("level") & (score <= -threshold)
    kind = when(score >= threshold, "flood").when(is_slump, "slump")
    outliers_df = daily_df.withColumns({"kind": kind, "days": lit(1)}).filter(
        "kind IS NOT NULL"
    )
    inactive_runs_df = _find_inactive_runs(daily_df, holidays).filter(
        col("chance") <= max_probability
    )
    return union_all(outliers_df, inactive_runs_df).select(
        *(
            "broker_id",
            "issue_date",
            "effort_total",
            F.pow("normal", 2).alias("usual_effort"),
        ),
        *(score.alias("score"), "kind", "days", "chance"),
    )


def _daily_sums(
    quotes_df: DataFrame, holidays: Collection[date], as_of: date
) -> DataFrame:
    """Return daily sums with per-broker statistics. Each window has at most one row per day.

    Business days with quotes get a ``level`` (the square root of the count) and ``silent_days``
    (the number of inactive business days that follow).
    """
    day = col("issue_date")
    broker_window = Window.partitionBy("broker_id")
    later_days_window = broker_window.orderBy(day.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_active = is_business_day("issue_date", holidays) & (col("effort_total") > 0)
    inactive_run_end = f"coalesce(next_quoted - 1, DATE '{as_of}')"
    inactive_days = count_days("issue_date + 1", inactive_run_end, holidays=holidays)
    return (
        quotes_df.filter(isnotnull("broker_id") & (day <= as_of))
        .groupBy("broker_id", day)
        .agg(*sum_measures(effort_total=COUNT))
        .withColumn("level", when(is_active, sqrt("effort_total")))
        .withColumn("next_quoted", F.min(when(is_active, day)).over(later_days_window))
        .withColumn("silent_days", when(is_active, inactive_days).otherwise(0))
        .withColumns(
            {
                "own_normal": median("level").over(broker_window),
                "quoting_days": count("level").over(broker_window),
                "all_silent_days": F.sum("silent_days").over(broker_window),
                "silences": count_if(col("silent_days") > 0).over(broker_window),
            }
        )
        .withColumn(
            "own_spread", median(F.expr("abs(level - own_normal)")).over(broker_window)
        )
    )


def _with_baseline(daily_df: DataFrame) -> DataFrame:
    """Shrink each broker's statistics toward the prior; a larger baseline shift widens the spread."""
    last_active_df = daily_df.filter("level IS NOT NULL AND next_quoted IS NULL")
    peer_aggregates = (
        "exp(avg(ln(own_normal)))",
        "avg(own_spread)",
        "avg(quoting_days / timeline)",
    )
    peer_baseline, peer_spread, peer_rate = (
        last_active_df.selectExpr("*", "quoting_days + all_silent_days AS timeline")
        .selectExpr(*[f"round(coalesce({expr}, 0), 6)" for expr in peer_aggregates])
        .first()
    )

    def shrinkage_sql(column: str, prior: float) -> str:
        weighted_value = f"quoting_days * coalesce({column}, 0)"
        return f"({weighted_value} + {PEER_PRIOR_DAYS * prior}) / (quoting_days + {PEER_PRIOR_DAYS})"

    stddev = f"{_MAD_TO_STDDEV} * {shrinkage_sql('own_spread', peer_spread)}"
    spread = (
        f"hypot(greatest({stddev}, {_NOISE_STDDEV}), coalesce(own_normal - normal, 0))"
    )
    return daily_df.withColumn(
        "normal", F.expr(shrinkage_sql("own_normal", peer_baseline))
    ).withColumns({"spread": F.expr(spread), "peer_rate": lit(peer_rate)})


def _find_inactive_runs(daily_df: DataFrame, holidays: Collection[date]) -> DataFrame:
    """Return each inactive run with the probability that any of the broker's runs lasts as long.

    The quoting rate is itself uncertain, so each inactive day slightly raises the estimated
    probability of another.
    """
    inactive_days = (
        f"all_silent_days - silent_days + {PEER_PRIOR_DAYS} * (1 - peer_rate) + passed"
    )
    continuation_prob = f"({inactive_days}) / ({inactive_days} + quoting_days + {PEER_PRIOR_DAYS} * peer_rate)"
    survival_prob = f"aggregate(sequence(0, silent_days - 1), 1D, (so_far, passed) -> so_far * {continuation_prob})"
    return daily_df.filter("silent_days > 0").withColumns(
        {
            "issue_date": next_business_day("issue_date", holidays),
            "effort_total": lit(0),
            "kind": lit("slump"),
            "days": col("silent_days"),
            "chance": F.expr(f"if(silent_days > 0, silences * {survival_prob}, 1)"),
        }
    )
