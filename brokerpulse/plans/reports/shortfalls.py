"""Reports on shortfalls against renewal targets and budgets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, desc, expr, when

from brokerpulse.functions.dates import year_month
from brokerpulse.functions.numbers import COUNT, MONEY, rounded_quotient, sum_measures
from brokerpulse.operators.joins import union_all
from brokerpulse.operators.ranking import top_k_per_group
from brokerpulse.plans.network import (
    get_current_brokers,
    filter_motor_budget,
    motor_only,
)
from brokerpulse.sources.codes import get_renewal_targets


def renewal_rate_vs_target(
    renewals: DataFrame, hierarchy: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return each branch's monthly renewal rate, territory target and policy shortfall."""
    count_aggs = sum_measures(expected=COUNT, renewed=COUNT)
    rate = when(col("expected") > 0, rounded_quotient("100 * renewed", "expected", 2))
    shortfall = ceil(expr("renewal_pct * expected * 0.01 - renewed")).cast(COUNT)
    return (
        renewals.groupBy("broker_id", "ref_month")
        .agg(*count_aggs)
        .join(
            get_current_brokers(hierarchy, "territory_id", "branch_id"),
            "broker_id",
            "left",
        )
        .groupBy("ref_month", "territory_id", "branch_id")
        .agg(*count_aggs, year_month("ref_month").alias("year_month"))
        .join(get_renewal_targets(codes), ["territory_id", "year_month"], "left")
        .select(
            *("ref_month", "territory_id", "branch_id", "expected", "renewed"),
            rate.alias("renewed_pct"),
            col("renewal_pct").alias("target_pct"),
            when(shortfall < 0, 0).otherwise(shortfall).alias("policies_short"),
        )
    )


def find_largest_shortfalls(
    budget: DataFrame,
    premium: DataFrame,
    hierarchy: DataFrame,
    as_of: date,
    top_k: int = 5,
) -> DataFrame:
    """Return the top brokers by motor budget shortfall per branch and month, up to ``as_of``."""
    motor_budget = filter_motor_budget(budget).select(
        "broker_id", "ref_month", "budget"
    )
    motor_premium = motor_only(premium).select(
        "broker_id", "ref_month", "premium_total"
    )
    shortfalls = (
        union_all(motor_budget, motor_premium)
        .filter(col("ref_month") <= as_of)
        .groupBy("broker_id", "ref_month")
        .agg(*sum_measures(budget=MONEY, premium_total=MONEY))
        .withColumn("gap", expr("budget - premium_total").cast(MONEY))
        .filter("budget > 0 AND gap > 0")
        .join(
            get_current_brokers(hierarchy.filter("branch_id IS NOT NULL"), "branch_id"),
            "broker_id",
        )
    )
    ranked = top_k_per_group(
        shortfalls,
        ["ref_month", "branch_id"],
        [desc("gap"), "broker_id"],
        top_k,
        rank="gap_rank",
    )
    return ranked.select(
        "ref_month",
        "branch_id",
        "gap_rank",
        "broker_id",
        "budget",
        "premium_total",
        "gap",
    )
