"""Dense grid with a row for every broker, line and sector, with or without sales in the month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, row_number

from brokerpulse.functions.dates import date_array
from brokerpulse.functions.months import year_start
from brokerpulse.functions.numbers import sums
from brokerpulse.operators.colocated import repartition_by_slot
from brokerpulse.operators.joins import all_not_null_sql, union_all, anti_join
from brokerpulse.operators.key_filters import filter_by_keys
from brokerpulse.operators.updates import fill_from, overwrite_from
from brokerpulse.plans.attainment.run import AttainmentRun
from brokerpulse.plans.network import (
    MOTOR,
    SALES_KEY,
    get_active_advisors,
    get_current_brokers,
    folded,
    month_range_predicate,
)
from brokerpulse.sources.buckets import BUCKET_SLOT_COLUMN, get_bucket_count
from brokerpulse.sources.codes import get_channels, get_service_names
from brokerpulse.sources.inputs import Tables
from brokerpulse.sources.schemas import CHANNEL, FORECAST, ORG, PREMIUM, SERVICE
from brokerpulse.sources.scratch import materialize

# The sector of a broker's placeholder row.
UNKNOWN_SECTOR = "INDETERMINADO"

MONTH_KEY = ("ref_month", *SALES_KEY)
ATTRIBUTES = {**ORG, **CHANNEL, **SERVICE}
AMOUNTS = {**PREMIUM, **FORECAST}
LEADS = "leads"

_HAS_NO_TERRITORY = "territory_id IS NULL"
_NEEDS_NO_REPAIR = all_not_null_sql(("territory_id", *SERVICE))


def build_attainment_base(
    key_sums: DataFrame, tables: Tables, run: AttainmentRun
) -> DataFrame:
    """Build the backfilled grid, with one row per month, key and set of attributes.

    A key can have multiple attribute sets, for example when its broker changed advisor mid-month.
    The first in column order, nulls first, is flagged as the key's primary row in ``leads``.
    The output uses the same bucketing as ``key_sums``.
    """
    premium = month_premium(tables["premium_monthly"], run)
    incomplete = union_all(
        premium.filter(f"NOT ({_NEEDS_NO_REPAIR})"),
        _build_zero_rows(key_sums, tables, run),
    )
    with_hierarchy = backfill_hierarchy(
        materialize(incomplete, "incomplete"), tables, run
    )
    with_service_type = fill_service_type(
        with_hierarchy, tables["staff_users"], tables["code_lists"]
    )
    backfilled = union_all(premium.filter(_NEEDS_NO_REPAIR), with_service_type)
    # Null keys never match, so salt those rows to keep them from forming one skewed partition.
    has_complete_key = all_not_null_sql(SALES_KEY)
    salt = f"if({has_complete_key}, NULL, hash({', '.join(ATTRIBUTES)}))"
    aggregated = _sum_amounts(
        repartition_by_slot(backfilled, [*SALES_KEY, salt], get_bucket_count(key_sums)),
        BUCKET_SLOT_COLUMN,
    )
    is_first = (
        row_number().over(
            Window.partitionBy(BUCKET_SLOT_COLUMN, *MONTH_KEY).orderBy(*ATTRIBUTES)
        )
        == 1
    )
    return aggregated.withColumn(LEADS, is_first & expr(has_complete_key))


def find_missing_keys(
    key_sums: DataFrame, tables: Tables, run: AttainmentRun
) -> DataFrame:
    """Return the keys that need a zero row: those expected in ``key_sums`` but without premium.

    A current broker without any premium in the month also gets a placeholder key.
    """
    placeholders = tables["broker_hierarchy"].select(
        explode(date_array(run.months)).alias("ref_month"),
        "broker_id",
        lit(MOTOR).alias("line"),
        lit(UNKNOWN_SECTOR).alias("sector"),
    )
    brokers_without_sales = anti_join(
        placeholders, key_sums.filter("is_sold"), ["ref_month", "broker_id"]
    )
    return union_all(
        key_sums.filter("is_expected AND NOT is_sold").select(*MONTH_KEY),
        brokers_without_sales,
    ).distinct()


def build_dense_base(
    key_sums: DataFrame, tables: Tables, run: AttainmentRun
) -> DataFrame:
    """Union the month's premium (recorded attributes) with zero rows (current hierarchy)."""
    return union_all(
        month_premium(tables["premium_monthly"], run),
        _build_zero_rows(key_sums, tables, run),
    )


def month_premium(premium: DataFrame, run: AttainmentRun) -> DataFrame:
    """Pre-aggregate the month's premium by key and attributes, so later joins avoid raw rows."""
    return _sum_amounts(folded(premium).filter(col("ref_month").isin(run.months)))


def replacement_records(
    history: DataFrame, codes: DataFrame, run: AttainmentRun
) -> DataFrame:
    """Return the hierarchy snapshot used to backfill a missing record, per month and broker.

    The first pass selects the latest year-to-date snapshot. If there is none or it also lacks a
    territory, the second pass falls back to the latest snapshot overall, even if future-dated.
    """
    snapshot = f"struct(ref_month AS snapshot_month, {', '.join(ORG)}, agreement_id)"
    ytd_snapshots = ", ".join(
        f"struct(DATE '{month}' AS ref_month,"
        f" max({snapshot}) FILTER (WHERE {month_range_predicate(year_start(month), month)}) AS this_year)"
        for month in run.months
    )
    has_territory = "this_year.territory_id IS NOT NULL"
    return (
        history.groupBy("broker_id")
        .agg(
            expr(f"max({snapshot}) AS any_year"),
            expr(f"array({ytd_snapshots}) AS by_month"),
        )
        .selectExpr("broker_id", "any_year", "inline(by_month)")
        .selectExpr(
            "ref_month",
            "broker_id",
            f"if({has_territory}, 1, 2) AS lookup_pass",
            f"if({has_territory}, this_year, any_year) AS chosen",
        )
        .select("ref_month", "broker_id", "lookup_pass", "chosen.*")
        .join(get_channels(codes), "agreement_id", "left")
        .drop("agreement_id")
    )


def backfill_hierarchy(
    grid: DataFrame, tables: Tables, run: AttainmentRun
) -> DataFrame:
    """Overwrite all hierarchy and channel columns of materialized grid rows with no territory.

    The history scan is filtered to the affected brokers, and only the affected rows are joined.
    """
    missing_territory = grid.filter(_HAS_NO_TERRITORY)
    history = filter_by_keys(
        tables["hierarchy_history"], missing_territory, "broker_id"
    )
    records = replacement_records(history, tables["code_lists"], run)
    replacement = records.drop("lookup_pass", "snapshot_month")
    backfilled = overwrite_from(
        missing_territory, replacement, ["ref_month", "broker_id"], where="true"
    )
    return grid.filter(f"NOT {_HAS_NO_TERRITORY}").unionByName(backfilled)


def fill_service_type(grid: DataFrame, users: DataFrame, codes: DataFrame) -> DataFrame:
    """Fill null service types from the advisor's accounts, then null service names from the type."""
    max_service_type = F.max("service_type_id").alias("service_type_id")
    advisor_types = (
        get_active_advisors(users).groupBy("advisor_id").agg(max_service_type)
    )
    with_service_type = fill_from(
        grid, advisor_types, ["advisor_id"], "service_type_id"
    )
    return fill_from(
        with_service_type, get_service_names(codes), ["service_type_id"], "service_name"
    )


def _build_zero_rows(
    key_sums: DataFrame, tables: Tables, run: AttainmentRun
) -> DataFrame:
    brokers = get_current_brokers(tables["broker_hierarchy"], *ORG, "agreement_id")
    return (
        find_missing_keys(key_sums, tables, run)
        .join(brokers, "broker_id", "left")
        .join(get_channels(tables["code_lists"]), "agreement_id", "left")
        .selectExpr(*MONTH_KEY, *ORG, *CHANNEL, *[f"0 AS {name}" for name in AMOUNTS])
    )


def _sum_amounts(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy(*MONTH_KEY, *ATTRIBUTES, *extra_keys).agg(*sums(AMOUNTS))
