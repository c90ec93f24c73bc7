"""Portfolio trends. Windows run on monthly aggregates, so the month count bounds partition size."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    expr,
    lag,
    lit,
    try_divide,
    year,
)

from brokerpulse.functions.dates import month_index
from brokerpulse.functions.months import month_start
from brokerpulse.functions.numbers import MONEY, sum_measures
from brokerpulse.operators.timelines import number_runs
from brokerpulse.plans.network import month_range_predicate
from brokerpulse.plans.portfolio.scorecard import ON_TARGET_PCT, attainment_pct


def find_below_target_streaks(portfolio: DataFrame, min_months: int = 3) -> DataFrame:
    """Find each root's streaks of consecutive below-target months. A missing month ends a streak."""
    below_target_months = (
        portfolio.filter("root_id IS NOT NULL")
        .groupBy("root_id", "ref_month")
        .agg(*sum_measures(premium=MONEY, budget=MONEY))
        .filter(attainment_pct("premium", "budget") < ON_TARGET_PCT)
    )
    root_window = Window.partitionBy("root_id").orderBy("ref_month")
    is_consecutive = add_months(lag("ref_month").over(root_window), 1) == col(
        "ref_month"
    )
    latest_month = portfolio.agg(F.max("ref_month")).scalar()
    return (
        number_runs(below_target_months, root_window, is_consecutive)
        .groupBy("root_id", "run_no")
        .agg(
            F.min("ref_month").alias("first_month"),
            F.max("ref_month").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            expr("sum(budget - premium)").cast(MONEY).alias("shortfall"),
        )
        .filter(col("month_count") >= min_months)
        .withColumn("ongoing", col("last_month") == latest_month)
        .drop("run_no")
    )


def find_ytd_mismatches(portfolio: DataFrame) -> DataFrame:
    """Find broker months where the source YTD premium differs from the computed running total."""
    ytd_window = Window.partitionBy("broker_id", year("ref_month")).orderBy("ref_month")
    return (
        portfolio.filter("broker_id IS NOT NULL")
        .groupBy("broker_id", "ref_month")
        .agg(*sum_measures(premium=MONEY, premium_ytd=MONEY))
        .select(
            "broker_id",
            "ref_month",
            col("premium_ytd").alias("delivered_ytd"),
            F.sum("premium").over(ytd_window).cast(MONEY).alias("computed_ytd"),
        )
        .withColumn("difference", expr("delivered_ytd - computed_ytd").cast(MONEY))
        .filter("difference <> 0")
    )


def fit_premium_trend(
    portfolio: DataFrame, as_of: date, months: int = 12, min_months: int = 3
) -> DataFrame:
    """Fit a least-squares line to each root's latest closed months and forecast the next month.

    The oldest month is x = 0. Months without values are excluded rather than treated as 0. The
    moments are summed as decimals, so the fit does not depend on row order.
    """
    first_month = month_start(as_of, -months)
    monthly = (
        portfolio.filter(month_range_predicate(first_month, month_start(as_of, -1)))
        .filter("root_id IS NOT NULL AND premium IS NOT NULL")
        .groupBy(
            "root_id",
            (month_index("ref_month") - month_index(lit(first_month))).alias("x"),
        )
        .agg(F.sum("premium").cast(MONEY).alias("y"))
    )
    denominator = expr("count(*) * sum(x * x) - sum(x) * sum(x)")
    slope_num = expr("count(*) * sum(x * y) - sum(x) * sum(y)")
    intercept_num = expr("sum(y) * sum(x * x) - sum(x) * sum(x * y)")
    numerators = {
        "slope": slope_num,
        "intercept": intercept_num,
        "next_month": intercept_num + slope_num * months,
    }
    return (
        monthly.groupBy("root_id")
        .agg(
            count("*").cast("int").alias("month_count"),
            *[
                try_divide(num.cast("double"), denominator).alias(name)
                for name, num in numerators.items()
            ],
        )
        .filter(col("month_count") >= min_months)
    )
