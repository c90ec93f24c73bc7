"""Broker network extracts: the broker directory and facts updated from the current hierarchy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    isnull,
    lit,
    lpad,
    month,
)

from brokerpulse.defaults import AS_OF
from brokerpulse.functions.dates import month_name
from brokerpulse.functions.months import month_start
from brokerpulse.functions.numbers import COUNT, MONEY, ratio_or_zero, sum_measures
from brokerpulse.functions.text import first_name, format_percent, truncate_text
from brokerpulse.operators.joins import union_all, anti_join
from brokerpulse.operators.ranking import greatest_per_key
from brokerpulse.operators.updates import (
    fill_from,
    merge_upsert,
    overwrite_from,
    replace_by_key,
    update_from,
)
from brokerpulse.plans.alerts.messages import DigestFormat
from brokerpulse.plans.hierarchy.history import POSITION_COLUMNS
from brokerpulse.plans.network import (
    SALES_KEY,
    get_current_brokers,
    folded,
    filter_motor_budget,
)
from brokerpulse.sources.inputs import read_table, read_tables
from brokerpulse.sources.schemas import PREMIUM, SERVICE, build_cast_exprs


def latest_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each broker's root, advisor, branch and territory from its latest snapshot."""
    history_df = read_table(spark, folder, "hierarchy_history")
    return greatest_per_key(history_df, ["broker_id"], ["ref_month", *POSITION_COLUMNS])


def broker_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest snapshots into the current hierarchy to add missing advisors and brokers."""
    latest_df = latest_positions(spark, folder).drop("ref_month")
    current_df = _load_current_brokers(spark, folder, *POSITION_COLUMNS)
    merged_df = merge_upsert(
        current_df, latest_df, ["broker_id"], ["advisor_id"], isnull("advisor_id")
    )
    return merged_df.drop("matches")


def upcoming_hierarchy(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return this month's snapshot, replacing a broker's rows with next month's where available."""
    history_df = read_table(spark, folder, "hierarchy_history")
    current_month_df = history_df.filter(col("ref_month") == month_start(as_of))
    next_month_df = history_df.filter(col("ref_month") == month_start(as_of, 1))
    return replace_by_key(current_month_df, next_month_df, ["broker_id"])


def blank_premium_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Return a typed, zero-filled premium row per current broker as a template for corrections."""
    brokers_df = _load_current_brokers(spark, folder, *POSITION_COLUMNS)
    return brokers_df.selectExpr(
        "*", *build_cast_exprs(SERVICE, "NULL"), *build_cast_exprs(PREMIUM, "0")
    )


def known_sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (broker, line, sector) keys across all motor fact tables."""
    *fact_dfs, budget_df = read_tables(
        spark,
        folder,
        "premium_monthly",
        "quote_daily",
        "renewal_monthly",
        "broker_budget",
    )
    key_dfs = [
        df.select(*SALES_KEY)
        for df in (*map(folded, fact_dfs), filter_motor_budget(budget_df))
    ]
    return union_all(*key_dfs).distinct()


def brokers_without_life_business(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return current brokers that are not in the month's life portfolio.

    Follows SQL NOT IN semantics: the result is empty if any of the month's rows has a null broker.
    Uses an anti join and a null check because Spark would broadcast the whole NOT IN subquery.
    """
    portfolio_df = read_table(spark, folder, "portfolio_broker")
    current_month_df = portfolio_df.filter(col("ref_month") == month_start(as_of))
    null_broker_count = current_month_df.agg(count_if(isnull("broker_id"))).scalar()
    unmatched_df = anti_join(
        _load_current_brokers(spark, folder, "advisor_id"),
        current_month_df,
        ["broker_id"],
    )
    return unmatched_df.filter(null_broker_count == 0)


def portfolio_under_current_advisor(spark: SparkSession, folder: str) -> DataFrame:
    """Reassign monthly life premium to current advisors, leaving unmatched brokers unchanged."""
    advisors_df = _load_current_brokers(spark, folder, "advisor_id")
    return update_from(
        _load_life_premium(spark, folder, "advisor_id"), advisors_df, ["broker_id"]
    )


def placed_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly life premium, using the current branch and territory where territory is null."""
    location_cols = ("branch_id", "territory_id")
    premium_df = _load_life_premium(spark, folder, *location_cols)
    brokers_df = _load_current_brokers(spark, folder, *location_cols)
    return overwrite_from(
        premium_df, brokers_df, ["broker_id"], where="territory_id IS NULL"
    )


def named_quoters(spark: SparkSession, folder: str) -> DataFrame:
    """Return quote totals per broker ID and name, filling missing names from the hierarchy."""
    quotes_df = read_table(spark, folder, "quote_daily")
    totals_df = quotes_df.groupBy("broker_id", "broker_name").agg(
        *sum_measures(effort_total=COUNT)
    )
    return fill_from(
        totals_df,
        _load_current_brokers(spark, folder, "broker_name"),
        ["broker_id"],
        "broker_name",
    )


def portfolio_captions(spark: SparkSession, folder: str) -> DataFrame:
    """Format display labels for each life portfolio row, for use in cards and messages."""
    display_name = truncate_text(col("root_name"), DigestFormat.name_width)
    attainment_label = concat(
        lit(": "), format_percent(ratio_or_zero("100 * premium", "budget", 2))
    )
    return read_table(spark, folder, "portfolio_broker").select(
        "broker_id",
        "ref_month",
        lpad(month("ref_month"), 2, "0").alias("month_digits"),
        first_name("advisor_name").alias("advisor_first_name"),
        concat_ws(" / ", "territory_name", "branch_name").alias("place"),
        concat(
            display_name, lit("\n"), month_name("ref_month"), attainment_label
        ).alias("caption"),
    )


def _load_current_brokers(
    spark: SparkSession, folder: str, *attributes: str
) -> DataFrame:
    return get_current_brokers(
        read_table(spark, folder, "broker_hierarchy"), *attributes
    )


def _load_life_premium(spark: SparkSession, folder: str, *attributes: str) -> DataFrame:
    portfolio_df = read_table(spark, folder, "portfolio_broker")
    return portfolio_df.groupBy("broker_id", "ref_month", *attributes).agg(
        *sum_measures(premium=MONEY)
    )
