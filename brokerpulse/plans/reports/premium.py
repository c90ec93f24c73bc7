"""Premium reports: channel rollup, growth bridge, cohort retention and cross-sell."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    equal_null,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from brokerpulse.functions.dates import month_index
from brokerpulse.functions.months import year_start
from brokerpulse.functions.numbers import (
    COUNT,
    MONEY,
    zero_if_null,
    sum_where,
    sum_measures,
)
from brokerpulse.operators.joins import join_lookup, union_all
from brokerpulse.operators.periods import comparison_spans
from brokerpulse.operators.ranking import compute_prefix_sums
from brokerpulse.plans.network import get_current_brokers, month_range_predicate
from brokerpulse.sources.scratch import materialize

CHANNEL_IDS = ("channel1_id", "channel2_id", "channel3_id", "channel4_id")


def channel_rollup(premium: DataFrame) -> DataFrame:
    """Roll up monthly totals to every channel level, with each node's share of its parent."""
    measures = {"premium_total": MONEY, "policies_total": COUNT}
    levels = list(enumerate(CHANNEL_IDS, 1))
    path = [
        expr(f"if(channel_depth >= {depth}, {name}, NULL) {name}")
        for depth, name in levels
    ]
    # A parent's total is the sum of its children. The number of channels bounds the window size.
    parent_path = [
        expr(f"if(channel_depth > {depth}, {name}, NULL)") for depth, name in levels
    ]
    sibling_window = Window.partitionBy("ref_month", "channel_depth", *parent_path)
    share = try_divide(
        expr("double(premium_total)"), F.sum("premium_total").over(sibling_window)
    )
    return (
        premium.groupBy("ref_month", *CHANNEL_IDS, "broker_id")
        .agg(*sum_measures(**measures))
        .withColumn("new_from_depth", _path_divergence_depth())
        .groupBy("ref_month", *CHANNEL_IDS, "new_from_depth")
        .agg(*sum_measures(**measures), count("broker_id").alias("brokers"))
        .selectExpr("*", f"explode(sequence(0, {len(CHANNEL_IDS)})) AS channel_depth")
        .groupBy("ref_month", "channel_depth", *path)
        .agg(
            *sum_measures(**measures),
            sum_where("channel_depth >= new_from_depth", "brokers", COUNT).alias(
                "brokers"
            ),
        )
        .withColumn("parent_share", when(col("channel_depth") > 0, share))
    )


def _path_divergence_depth() -> Column:
    """Return the depth where a broker's channel path diverges from its previous path that month.

    Counting each path from that depth down counts the broker once per node. This gives exact
    distinct counts without shuffling each broker once per depth.
    """
    path_window = Window.partitionBy("ref_month", "broker_id").orderBy(*CHANNEL_IDS)
    divergence = when(row_number().over(path_window) == 1, 0)
    for depth, name in enumerate(CHANNEL_IDS, 1):
        divergence = divergence.when(
            ~equal_null(name, lag(name).over(path_window)), depth
        )
    return divergence


def growth_bridge(premium: DataFrame, hierarchy: DataFrame, as_of: date) -> DataFrame:
    """Break down each branch's year-over-year change in YTD premium by broker category."""
    spans = comparison_spans(as_of, aligned_january=True)
    in_prior_ytd, in_current_ytd = (
        month_range_predicate(spans[name].first, spans[name].last)
        for name in ("ytd_ly", "ytd")
    )
    prior_ytd, current_ytd = (
        sum_where(period, "premium_total", MONEY)
        for period in (in_prior_ytd, in_current_ytd)
    )
    category = (
        when(expr(f"NOT any({in_prior_ytd})"), "gained")
        .when(expr(f"NOT any({in_current_ytd})"), "lost")
        .when(current_ytd > prior_ytd, "growing")
        .otherwise("shrinking")
    )
    category_deltas = [
        sum_where(f"kind = '{name}'", "new - old", MONEY).alias(name)
        for name in ("gained", "lost", "growing", "shrinking")
    ]
    return (
        premium.filter(
            f"broker_id IS NOT NULL AND ({in_prior_ytd} OR {in_current_ytd})"
        )
        .groupBy("broker_id")
        .agg(prior_ytd.alias("old"), current_ytd.alias("new"), category.alias("kind"))
        .join(get_current_brokers(hierarchy, "branch_id"), "broker_id", "left")
        .groupBy("branch_id")
        .agg(
            F.sum("old").cast(MONEY).alias("premium_ytd_ly"),
            *category_deltas,
            F.sum("new").cast(MONEY).alias("premium_ytd"),
        )
    )


def compute_cohort_retention(premium: DataFrame) -> DataFrame:
    """Count producing brokers by cohort month and age, filling missing months with zeros."""
    cohort_month = F.min("ref_month").over(Window.partitionBy("broker_id"))
    age = month_index("ref_month") - month_index("cohort_month")
    cohort_metrics = (
        premium.filter("broker_id IS NOT NULL")
        .groupBy("broker_id", "ref_month")
        .agg(*sum_measures(premium_total=MONEY))
        .filter("premium_total > 0")
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", age.alias("age_months"))
        .agg(
            struct(
                count("*").alias("producing"), *sum_measures(premium_total=MONEY)
            ).alias("cell")
        )
    )
    max_age = premium.agg(month_index(F.max("ref_month"))).scalar() - month_index(
        "cohort_month"
    )
    metrics_at_age = col("by_age")[col("age_months")]
    return (
        cohort_metrics.groupBy("cohort_month")
        .agg(
            map_from_entries(collect_list(struct("age_months", "cell"))).alias("by_age")
        )
        .withColumn("age_months", explode(sequence(lit(0), max_age)))
        .select(
            "cohort_month",
            "age_months",
            expr("by_age[0].producing").alias("cohort_size"),
            zero_if_null(metrics_at_age["producing"]).alias("producing"),
            zero_if_null(metrics_at_age["premium_total"]).alias("premium_total"),
        )
    )


def build_cross_sell_report(
    premium: DataFrame, portfolio: DataFrame, as_of: date
) -> DataFrame:
    """Return each root's YTD motor and life premium, and its rank by motor premium."""
    motor = premium.selectExpr("root_id", "ref_month", "premium_total AS motor_premium")
    life = portfolio.selectExpr("root_id", "ref_month", "premium AS life_premium")
    root_totals = materialize(
        union_all(motor, life)
        .filter(
            f"root_id IS NOT NULL AND {month_range_predicate(year_start(as_of), as_of)}"
        )
        .groupBy("root_id")
        .agg(*sum_measures(motor_premium=MONEY, life_premium=MONEY)),
        "roots",
    ).withColumn("descending", -col("motor_premium"))
    rank_offsets = compute_prefix_sums(
        root_totals, [], "descending", {"roots_ahead": lit(1)}
    )
    sells_motor = col("motor_premium") > 0
    sells_life = col("life_premium") > 0
    product_mix = (
        when(sells_motor & sells_life, "both")
        .when(sells_motor, "motor_only")
        .when(sells_life, "life_only")
        .otherwise("neither")
    )
    return join_lookup(root_totals, rank_offsets, ["descending"]).select(
        "root_id",
        "motor_premium",
        "life_premium",
        product_mix.alias("sells"),
        expr("roots_ahead + 1").alias("motor_rank"),
    )
