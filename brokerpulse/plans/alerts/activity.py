"""Quoting activity of the broker groups monitored by the inactivity alert.

The current month is the month of the data date. Quotes are attributed to their issue month and to
the root and advisor recorded on the quote, which may differ from the current hierarchy.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofweek,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from brokerpulse.functions.dates import MONDAY_TO_FRIDAY, month_name, month_of
from brokerpulse.functions.months import month_end, month_start
from brokerpulse.functions.numbers import (
    COUNT,
    ratio_or_zero,
    sum_where,
    sum_measures,
    truncated_quotient,
)
from brokerpulse.functions.text import normalize_label, format_percent
from brokerpulse.operators.joins import join_lookup, semi_join
from brokerpulse.operators.ranking import top_k_per_group
from brokerpulse.plans.network import (
    filter_active_users,
    get_current_brokers,
    is_well_rated,
)
from brokerpulse.sources.scratch import materialize

# The quote feed is complete up to this many days before a run.
DATA_DELAY_DAYS = 2
HISTORY_MONTHS = 12

ROOT_AND_ADVISOR = ["root_id", "advisor_id"]

_MAX_WEEKDAYS_IN_MONTH = 23


def get_data_date(run_time: datetime) -> date:
    return run_time.date() - timedelta(days=DATA_DELAY_DAYS)


def eligible_brokers(hierarchy: DataFrame, users: DataFrame) -> DataFrame:
    """Return the well-rated brokers whose advisor has an active account."""
    rating = normalize_label("rating").alias("rating")
    well_rated = get_current_brokers(
        hierarchy.filter(is_well_rated()), "root_id", "advisor_id", rating
    )
    advisors = filter_active_users(users).selectExpr("tax_id AS advisor_id")
    return semi_join(well_rated, advisors, ["advisor_id"])


def quote_history(quotes: DataFrame, eligible: DataFrame, data_date: date) -> DataFrame:
    """Return the eligible brokers' daily quote counts for the last 12 months.

    Rows are pre-aggregated by day so that high-volume brokers do not skew the join.
    """
    return (
        quotes.filter(col("ref_month") > add_months(lit(data_date), -HISTORY_MONTHS))
        .groupBy("broker_id", "broker_name", *ROOT_AND_ADVISOR, "issue_date")
        .agg(_sum_effort())
        .join(eligible, "broker_id", "left_semi")
    )


def materialize_current_month(
    quotes: DataFrame, eligible: DataFrame, data_date: date
) -> DataFrame:
    """Materialize the current month of ``quote_history`` for reuse by downstream steps."""
    month_quotes = quotes.filter(_issued_in(data_date))
    return materialize(quote_history(month_quotes, eligible, data_date), "month")


def inactive_roots(
    history: DataFrame, data_date: date, include_absent: bool = False
) -> DataFrame:
    """Return the roots, per advisor, whose current-month quote total is exactly 0.

    ``include_absent`` also includes roots in the history with no non-null counts for the month.
    """
    is_current_month = _issued_in(data_date)
    month_effort = F.sum(when(is_current_month, col("effort_total")))
    return (
        (history if include_absent else history.filter(is_current_month))
        .groupBy(*ROOT_AND_ADVISOR)
        .agg(
            *_max_aggregates("broker_id", "broker_name"),
            coalesce(month_effort == 0, lit(include_absent)).alias("inactive"),
        )
        .filter("inactive")
        .drop("inactive")
    )


def previous_month_quotes(history: DataFrame, data_date: date) -> DataFrame:
    """Return the previous month's quote total and name for each root and advisor with rows in it."""
    previous_month = month_start(data_date, -1)
    return (
        history.filter(_issued_in(previous_month))
        .groupBy(*ROOT_AND_ADVISOR)
        .agg(F.sum("effort_total").alias("prev_quotes"))
        .withColumn("prev_month_name", month_name(lit(previous_month)))
    )


def peak_months(history: DataFrame, data_date: date) -> DataFrame:
    """Return the peak month (latest on ties) and previous-month quotes per root and advisor."""
    peak = F.max(struct("effort_total", "month"))
    is_previous_month = f"month = DATE '{month_start(data_date, -1)}'"
    return (
        history.groupBy(*ROOT_AND_ADVISOR, month_of("issue_date").alias("month"))
        .agg(_sum_effort())
        .groupBy(*ROOT_AND_ADVISOR)
        .agg(
            peak["month"].alias("peak_month"),
            peak["effort_total"].alias("peak_quotes"),
            sum_where(is_previous_month, "effort_total", COUNT).alias("prev_quotes"),
        )
    )


def observed_weekdays(history: DataFrame, data_date: date) -> DataFrame:
    """Return a single row counting the current month's weekdays (Monday to Friday) with data."""
    weekday_history = history.filter(_issued_in(data_date) & _issued_on_weekday())
    return weekday_history.agg(count_distinct("issue_date").alias("day_count"))


def like_for_like_average(history: DataFrame, weekday_count: DataFrame) -> DataFrame:
    """Average the quotes over the first ``weekday_count`` weekdays with data in each month.

    The limit applies per root and month, so each advisor's daily row counts toward the same limit.
    """
    daily_totals = (
        history.filter(_issued_on_weekday())
        .groupBy(*ROOT_AND_ADVISOR, "issue_date")
        .agg(_sum_effort())
        .withColumn("month", month_of("issue_date"))
    )
    # No month has more weekdays than this, so the constant top-k limit drops no required rows.
    ranked_days = top_k_per_group(
        daily_totals,
        ["root_id", "month"],
        ["issue_date", "advisor_id"],
        _MAX_WEEKDAYS_IN_MONTH,
    )
    return (
        ranked_days.withColumn("day_count", weekday_count.scalar())
        .filter("place <= day_count")
        .groupBy(*ROOT_AND_ADVISOR, "day_count", "month")
        .agg(_sum_effort())
        .groupBy(*ROOT_AND_ADVISOR, "day_count")
        .agg(
            count("*").alias("month_count"), F.sum("effort_total").alias("total_quotes")
        )
        .withColumn("monthly_avg", truncated_quotient("total_quotes", "month_count"))
        .withColumn("daily_avg", truncated_quotient("total_quotes", "day_count"))
    )


def inactive_summary(
    quotes: DataFrame,
    eligible: DataFrame,
    month_history: DataFrame,
    data_date: date,
    include_absent: bool = False,
) -> DataFrame:
    """Return each inactive root's daily average, peak month and previous-month quotes.

    A root that is inactive under multiple advisors is assigned to the highest advisor id. Inactive
    roots are identified from the output of ``materialize_current_month``, and the year's raw rows
    are filtered to those roots before aggregation. Only ``include_absent`` requires the full
    history of all roots.
    """
    candidate_history = (
        quote_history(quotes, eligible, data_date) if include_absent else month_history
    )
    inactive = materialize(
        inactive_roots(candidate_history, data_date, include_absent), "inactive"
    )
    quotes_without_names = quotes.withColumn("broker_name", lit(None).cast("string"))
    inactive_quotes = semi_join(quotes_without_names, inactive, ["root_id"])
    inactive_history = materialize(
        quote_history(inactive_quotes, eligible, data_date), "history"
    )
    averages = like_for_like_average(
        inactive_history, observed_weekdays(month_history, data_date)
    )
    daily_avg, peak_quotes, prev_quotes = sum_measures(
        daily_avg=COUNT, peak_quotes=COUNT, prev_quotes=COUNT
    )
    return (
        inactive.join(averages, ROOT_AND_ADVISOR, "left")
        .join(peak_months(inactive_history, data_date), ROOT_AND_ADVISOR, "left")
        .groupBy("root_id")
        .agg(
            *_max_aggregates("advisor_id", "broker_id", "broker_name"),
            daily_avg,
            *_max_aggregates("peak_month"),
            peak_quotes,
            prev_quotes,
        )
    )


def advisor_coverage(
    history: DataFrame, eligible: DataFrame, data_date: date
) -> DataFrame:
    """Compute the roots in the current month's quotes as a share of each advisor's eligible roots."""
    seen_roots = history.filter(_issued_in(data_date)).selectExpr(
        *ROOT_AND_ADVISOR, "true AS seen"
    )
    return (
        seen_roots.unionByName(eligible.selectExpr(*ROOT_AND_ADVISOR, "false AS seen"))
        .filter("advisor_id IS NOT NULL")
        .distinct()
        .groupBy("advisor_id")
        .agg(
            expr("count(root_id) FILTER (WHERE seen)").alias("roots_seen"),
            expr("count(root_id) FILTER (WHERE NOT seen)").alias("roots_eligible"),
        )
        .withColumn(
            "coverage_pct", ratio_or_zero("100 * roots_seen", "roots_eligible", 2)
        )
        .withColumn("coverage_text", format_percent("coverage_pct"))
    )


def roots_without_quotes(
    quotes: DataFrame, eligible: DataFrame, data_date: date
) -> DataFrame:
    """Return eligible roots that the alert misses because they have no quote counts this month."""
    is_current_month = _issued_in(data_date)
    quoted_before = (col("issue_date") < month_start(data_date)) & (
        col("effort_total") > 0
    )
    broker_activity = quotes.groupBy("broker_id").agg(
        bool_or(is_current_month).alias("has_rows"),
        bool_or(is_current_month & isnotnull("effort_total")).alias("has_counts"),
        F.max(when(quoted_before, col("issue_date"))).alias("last_quote_date"),
    )
    return (
        join_lookup(
            eligible.filter("root_id IS NOT NULL"), broker_activity, ["broker_id"]
        )
        .groupBy("root_id")
        .agg(
            when(bool_or("has_rows"), "only_nulls")
            .otherwise("no_rows")
            .alias("reason"),
            *_max_aggregates("advisor_id"),
            count("*").alias("broker_count"),
            *_max_aggregates("last_quote_date"),
            count_if("has_counts").alias("brokers_heard"),
        )
        .filter("brokers_heard = 0")
        .drop("brokers_heard")
    )


def _issued_in(day: date) -> Column:
    return col("issue_date").between(month_start(day), month_end(day))


def _issued_on_weekday() -> Column:
    return dayofweek("issue_date").isin(*MONDAY_TO_FRIDAY)


def _sum_effort() -> Column:
    return expr("sum(effort_total) AS effort_total")


def _max_aggregates(*names: str) -> list[Column]:
    return [F.max(name).alias(name) for name in names]
