"""Reallocate motor budget across brokers and months while preserving the agreed totals."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, map_from_arrays

from brokerpulse.functions.dates import date_array
from brokerpulse.functions.months import month_start, year_start
from brokerpulse.functions.numbers import MONEY, sum_where, sum_measures
from brokerpulse.operators.allocation import allocate_capped_shares, fit_to_totals
from brokerpulse.operators.bounded import collect_bounded
from brokerpulse.operators.joins import union_all
from brokerpulse.operators.periods import comparison_spans
from brokerpulse.plans.network import (
    get_current_brokers,
    month_range_predicate,
    filter_motor_budget,
)
from brokerpulse.sources.scratch import materialize

# Each broker's allocation is capped at this multiple of its current budget.
BUDGET_CEILING = Decimal("1.5")
# Added to every month's weight, so that a month without premium still gets some budget.
BASE_WEIGHT = 1000


def reallocate_budget(
    budget: DataFrame, premium: DataFrame, hierarchy: DataFrame, as_of: date
) -> DataFrame:
    """Reallocate each branch's budget for the month across its brokers, weighted by YTD premium."""
    ytd_span = comparison_spans(as_of)["ytd"]
    month_budget = filter_motor_budget(budget).filter(
        col("ref_month") == month_start(as_of)
    )
    ytd_premium = premium.filter(month_range_predicate(ytd_span.first, ytd_span.last))
    brokers = (
        union_all(
            month_budget,
            ytd_premium.selectExpr("broker_id", "premium_total AS premium_ytd"),
        )
        .groupBy("broker_id")
        .agg(*sum_measures(budget=MONEY, premium_ytd=MONEY))
        .filter("budget > 0 AND premium_ytd > 0")
        .join(
            get_current_brokers(hierarchy.filter("branch_id IS NOT NULL"), "branch_id"),
            "broker_id",
        )
        .select("broker_id", "branch_id", "budget", "premium_ytd")
    )
    return allocate_capped_shares(
        materialize(brokers, "brokers"),
        group="branch_id",
        amount=col("budget"),
        weight=col("premium_ytd"),
        ceiling=col("budget") * BUDGET_CEILING,
        name="new_budget",
    )


def phase_budget(budget: DataFrame, premium: DataFrame, as_of: date) -> DataFrame:
    """Distribute each broker's yearly budget across months using prior-year seasonality.

    Preserves both each broker's yearly total and the company's monthly totals.
    """
    in_current_year = month_range_predicate(year_start(as_of), date(as_of.year, 12, 1))
    year_budget = filter_motor_budget(budget).filter(
        f"{in_current_year} AND broker_id IS NOT NULL AND budget > 0"
    )
    month_totals = dict(
        sorted(collect_bounded(year_budget.groupBy("ref_month").sum("budget")))
    )
    if not month_totals:
        return year_budget.selectExpr(
            "broker_id", "ref_month", "double(budget) AS phased_budget"
        )

    prior_year_months = [month_start(month, -12) for month in month_totals]
    premium_sums = [
        sum_where(month_range_predicate(month, month), "premium_total", MONEY)
        for month in prior_year_months
    ]
    weights = array(
        *[greatest(amount, lit(0)) + BASE_WEIGHT for amount in premium_sums]
    )
    prior_year_premium = premium.filter(col("ref_month").isin(prior_year_months))
    brokers = (
        union_all(
            year_budget,
            prior_year_premium.select("broker_id", "ref_month", "premium_total"),
        )
        .groupBy("broker_id")
        .agg(
            F.sum("budget").cast("double").alias("yearly"),
            weights.cast("array<double>").alias("by_month"),
        )
        .filter("yearly IS NOT NULL")
    )
    fitted = fit_to_totals(
        materialize(brokers, "brokers"),
        weights="by_month",
        row_total="yearly",
        column_totals=[float(total) for total in month_totals.values()],
    )
    phased = explode(map_from_arrays(date_array(month_totals), "by_month"))
    return fitted.select("broker_id", phased.alias("ref_month", "phased_budget"))
