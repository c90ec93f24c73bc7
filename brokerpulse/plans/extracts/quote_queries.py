"""Extract queries for daily quotes and document snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    date_format,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    last_day,
    lit,
    make_date,
    minute,
    month,
    when,
    year,
)

from brokerpulse.defaults import AS_OF
from brokerpulse.functions.dates import (
    MONDAY_TO_FRIDAY,
    timestamp_at_minute,
    date_key,
    month_of,
)
from brokerpulse.functions.months import month_start
from brokerpulse.functions.numbers import COUNT, sums, sum_measures
from brokerpulse.functions.text import normalize_label
from brokerpulse.operators.ranking import top_k_per_group
from brokerpulse.operators.updates import update_where
from brokerpulse.plans.attainment.targets import TARGET_SECTORS
from brokerpulse.plans.network import LATE_AFTER_DAYS, SALES_KEY, folded
from brokerpulse.plans.proposals.status import filter_month_end_snapshot
from brokerpulse.plans.proposals.vocabulary import get_state_names
from brokerpulse.sources.codes import entries
from brokerpulse.sources.inputs import read_table, read_tables
from brokerpulse.sources.schemas import QUOTE

_DAY_KEY = (*SALES_KEY, "issue_date")
_COUNTS = ("quotes_refused", "quotes_net", "quotes_total")
_MAX_DAYS_IN_MONTH = 31


def get_monthly_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Sum all quote measures by booking month, broker, line and sector."""
    return _quotes(spark, folder).groupBy("ref_month", *SALES_KEY).agg(*sums(QUOTE))


def find_invalid_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows issued after loading, with premium but no quotes, or more proposals than quotes."""
    return (
        _quotes(spark, folder)
        .filter(
            "issue_date > date(loaded_at)"
            " OR (quotes_total <= 0 AND quote_premium_total > 0)"
            " OR (quotes_net >= 0 AND quotes_net < proposals_total)"
        )
        .select(
            *_DAY_KEY, "loaded_at", *_COUNTS, "proposals_total", "quote_premium_total"
        )
    )


def get_weekend_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return quote rows in the target sectors that were issued on a Saturday or Sunday."""
    is_weekend = ~dayofweek("issue_date").isin(*MONDAY_TO_FRIDAY)
    target_sector_quotes = _quotes(spark, folder).filter(
        col("sector").isin(*TARGET_SECTORS)
    )
    return target_sector_quotes.filter(is_weekend).select(*_DAY_KEY, "effort_total")


def summarize_quote_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by booking month and arrival status: early, prompt, delayed, late or undated."""
    delay_days = datediff("loaded_at", "issue_date")
    arrival_status = (
        when(delay_days < 0, "early")
        .when(delay_days <= 1, "prompt")
        .when(delay_days <= LATE_AFTER_DAYS, "delayed")
        .when(delay_days > LATE_AFTER_DAYS, "late")
        .otherwise("undated")
    )
    by_arrival = _quotes(spark, folder).groupBy(
        "ref_month", arrival_status.alias("arrival")
    )
    return by_arrival.agg(count("*").alias("row_count"))


def repair_quote_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Set ``quotes_total`` to refused plus net quotes where it differs, and flag those rows."""
    counts = _quotes(spark, folder).select(
        *_DAY_KEY, *_COUNTS, lit(False).alias("repaired")
    )
    expected_total = expr("quotes_refused + quotes_net")
    updates = {"quotes_total": expected_total, "repaired": lit(True)}
    return update_where(counts, expected_total != col("quotes_total"), updates)


def get_quote_date_parts(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Derive each quote row's calendar columns for slicing in spreadsheets."""
    issue_date = col("issue_date")
    loaded_at = col("loaded_at")
    return _quotes(spark, folder).select(
        *_DAY_KEY,
        date_key(issue_date).alias("date_key"),
        date_format(issue_date, "MM/yyyy").alias("month_label"),
        dayofmonth(issue_date).alias("day_of_month"),
        dayofweek(issue_date).alias("weekday"),
        make_date(year(issue_date), month(issue_date), lit(1)).alias("month_start"),
        last_day(issue_date).alias("month_end"),
        date_sub(issue_date, 7).alias("week_before"),
        add_months(issue_date, -1).alias("month_before"),
        add_months(issue_date, -12).alias("year_before"),
        datediff(lit(as_of), issue_date).alias("age_days"),
        timestamp_at_minute(
            loaded_at.cast("date"), hour(loaded_at) * 60 + minute(loaded_at)
        ).alias("load_minute"),
    )


def get_root_last_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each root's latest issue date, latest load time and highest broker id."""
    return (
        _quotes(spark, folder)
        .groupBy("root_id")
        .agg(
            F.max("issue_date").alias("last_issue_date"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.max("broker_id").alias("newest_broker_id"),
        )
    )


def count_roots_per_advisor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact distinct count of roots with quote activity per advisor and month."""
    by_advisor = (
        _quotes(spark, folder)
        .filter("effort_total > 0")
        .groupBy("ref_month", "advisor_id")
    )
    return by_advisor.agg(count_distinct("root_id").alias("roots"))


def get_advisor_root_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (advisor, root) pairs across all quote rows."""
    return _quotes(spark, folder).select("advisor_id", "root_id").distinct()


def get_first_quote_days(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each advisor's first N days with quote rows in every month.

    N is the number of distinct issue dates in the as-of month to date, across all advisors.
    """
    daily_totals = (
        _quotes(spark, folder)
        .filter("issue_date IS NOT NULL")
        .groupBy("advisor_id", "issue_date")
        .agg(*sum_measures(effort_total=COUNT))
    )
    month_to_date = daily_totals.filter(
        col("issue_date").between(month_start(as_of), as_of)
    )
    group_keys = ["advisor_id", month_of("issue_date")]
    ranked = top_k_per_group(
        daily_totals, group_keys, ["issue_date"], _MAX_DAYS_IN_MONTH
    )
    return ranked.filter(
        col("place") <= month_to_date.agg(count_distinct("issue_date")).scalar()
    )


def find_quoted_keys_without_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales keys that have quote rows but no premium rows."""
    premium_keys = (
        folded(read_table(spark, folder, "premium_monthly"))
        .select(*SALES_KEY)
        .distinct()
    )
    return _quotes(spark, folder).select(*SALES_KEY).distinct().subtract(premium_keys)


def get_snapshot_documents(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return all documents in the month-end snapshot, unmodified."""
    return filter_month_end_snapshot(read_table(spark, folder, "proposal_fact"), as_of)


def get_decoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Join documents to their type and state names, dropping rows where either is unknown."""
    documents, codes = read_tables(spark, folder, "proposal_fact", "code_lists")
    document_types = entries(
        codes,
        "parameter",
        "document_key",
        normalize_label("code_name").alias("document_name"),
    )
    return (
        documents.join(document_types, "document_key")
        .join(get_state_names(codes), "state_key")
        .select(
            "snapshot_key",
            "proposal_no",
            "quote_no",
            "issued_at",
            "document_name",
            "status",
        )
    )


def _quotes(spark: SparkSession, folder: str) -> DataFrame:
    return folded(read_table(spark, folder, "quote_daily"))
