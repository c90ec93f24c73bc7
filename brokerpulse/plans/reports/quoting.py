"""Quote activity reports: sales funnel, month-to-date volume and broker reactivation."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
)

from brokerpulse.functions.dates import is_business_day, month_index, month_of
from brokerpulse.functions.months import month_start
from brokerpulse.functions.numbers import zero_if_null, ratio_if_positive, sum_measures
from brokerpulse.operators.joins import join_lookup, union_all
from brokerpulse.plans.alerts.messages import INACTIVITY_ALERT
from brokerpulse.plans.network import folded
from brokerpulse.sources.schemas import PREMIUM, QUOTE, pick_columns


def build_sales_funnel(quotes: DataFrame, premium: DataFrame) -> DataFrame:
    """Aggregate the sales funnel by month, advisor and sector, with last year's conversion rate."""
    keys = ("ref_month", "advisor_id", "sector")
    quote_cols = pick_columns(
        QUOTE, "quotes_total", "quotes_net", "proposals_total", "proposals_issued"
    )
    policy_cols = pick_columns(PREMIUM, "new_policies", "new_policy_premium")
    rates = {
        "conversion_pct": ratio_if_positive("100 * proposals_total", "quotes_net", 2),
        "avg_ticket": ratio_if_positive("new_policy_premium", "new_policies", 2),
    }
    monthly_window = Window.partitionBy("advisor_id", "sector").orderBy(
        month_index("ref_month")
    )
    prior_year_window = monthly_window.rangeBetween(-12, -12)
    return (
        union_all(
            folded(quotes).select(*keys, *quote_cols),
            folded(premium).select(*keys, *policy_cols),
        )
        .groupBy(*keys)
        .agg(*sum_measures(**quote_cols, **policy_cols))
        .withColumns(rates)
        .withColumn(
            "conversion_pct_ly", F.max("conversion_pct").over(prior_year_window)
        )
    )


def month_to_date_quotes(
    quotes: DataFrame, holidays: Collection[date], as_of: date
) -> DataFrame:
    """Compare each advisor's month-to-date quotes with the same business day a month earlier."""
    day = col("business_date")
    mtd_window = Window.partitionBy("advisor_id", "month").orderBy(day)
    same_day_window = Window.partitionBy("advisor_id", "day_no").orderBy(
        month_index("month")
    )
    last_day = least(F.last_day("month"), lit(as_of))
    return (
        quotes.filter(isnotnull("advisor_id") & (col("issue_date") <= as_of))
        .groupBy("advisor_id", "issue_date")
        .agg(F.sum("effort_total").alias("effort"))
        # At most one row per advisor and day remains. All later steps reuse this partitioning.
        .repartition("advisor_id")
        .groupBy("advisor_id", month_of("issue_date").alias("month"))
        .agg(
            map_from_entries(collect_list(struct("issue_date", "effort"))).alias(
                "by_day"
            )
        )
        .withColumn("business_date", explode(sequence("month", last_day)))
        .select(
            "advisor_id", "month", day, zero_if_null(col("by_day")[day]).alias("effort")
        )
        .withColumn("effort_mtd", F.sum("effort").over(mtd_window))
        .filter(is_business_day("business_date", holidays))
        .withColumn("day_no", row_number().over(mtd_window))
        .withColumn(
            "effort_mtd_prev",
            F.max("effort_mtd").over(same_day_window.rangeBetween(-1, -1)),
        )
        .select("advisor_id", day, "day_no", "effort_mtd", "effort_mtd_prev")
    )


def build_reactivation_report(
    quotes: DataFrame, outbox: DataFrame, users: DataFrame, as_of: date
) -> DataFrame:
    """Count inactive roots, next-month reactivations and alert days per closed month and advisor."""
    monthly = (
        quotes.filter("root_id IS NOT NULL AND issue_date IS NOT NULL")
        .groupBy("root_id", "advisor_id", month_of("issue_date").alias("idle_month"))
        .agg(F.sum("effort_total").alias("effort"))
    )
    # A single predicate on the aggregate prevents pushdown, so both uses of monthly share one scan.
    in_scope = f"advisor_id IS NOT NULL AND idle_month < DATE '{month_start(as_of)}'"
    inactive_roots = monthly.filter(f"if({in_scope}, effort, 1) = 0")
    next_month_activity = (
        monthly.withColumn("idle_month", add_months("idle_month", -1))
        .groupBy("root_id", "idle_month")
        .agg(F.sum("effort").alias("next_effort"))
    )
    alert_days = (
        outbox.filter(col("alert_id") == INACTIVITY_ALERT)
        .selectExpr("user_id", "date(created_at) AS day")
        .distinct()
        .join(users.selectExpr("user_id", "tax_id AS advisor_id"), "user_id")
        .groupBy(month_of("day").alias("idle_month"), "advisor_id")
        .agg(count_distinct("day").alias("alert_days"))
    )
    return (
        join_lookup(inactive_roots, next_month_activity, ["root_id", "idle_month"])
        .groupBy("idle_month", "advisor_id")
        .agg(
            count("*").alias("idle_roots"),
            expr("count_if(next_effort > 0) AS reactivated"),
        )
        .join(alert_days, ["idle_month", "advisor_id"], "left")
        .fillna({"alert_days": 0})
    )
