"""Queries for the attainment mart and its intermediate stages, for the month of an as-of date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brokerpulse.defaults import AS_OF
from brokerpulse.operators.levels import LEVEL
from brokerpulse.operators.periods import PeriodMeasures
from brokerpulse.plans.attainment import grid, mart, measures, targets
from brokerpulse.plans.attainment.run import AttainmentRun
from brokerpulse.plans.attainment.targets import (
    PACES,
    RATES,
    TARGET_KEY,
    TARGET_MEASURES,
    TARGETS,
)
from brokerpulse.sources.buckets import BUCKET_SLOT_COLUMN
from brokerpulse.sources.inputs import InputFolder, read_tables
from brokerpulse.sources.scratch import materialize


def attainment_mart(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return premium, quotes, renewals, budget and targets per broker, line and sector (209 columns)."""
    return mart.attainment_mart(InputFolder(spark, folder), AttainmentRun.on(as_of))


def missing_keys(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return keys with history, budget or a hierarchy record but no premium this month."""
    return grid.find_missing_keys(*_load_grid_inputs(spark, folder, as_of)).drop(
        "ref_month"
    )


def dense_base(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return this month's premium plus a zero-filled row per missing key, before any backfill."""
    return grid.build_dense_base(*_load_grid_inputs(spark, folder, as_of)).drop(
        "ref_month"
    )


def hierarchy_backfill(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each broker's fallback snapshot, used to backfill rows with no hierarchy record."""
    history_df, codes_df = read_tables(spark, folder, "hierarchy_history", "code_lists")
    return grid.replacement_records(history_df, codes_df, AttainmentRun.on(as_of)).drop(
        "ref_month"
    )


def backfilled_base(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the dense grid with the hierarchy backfilled on rows that have no territory."""
    sums_df, tables, run = _load_grid_inputs(spark, folder, as_of)
    dense_df = materialize(grid.build_dense_base(sums_df, tables, run), "dense")
    return grid.backfill_hierarchy(dense_df, tables, run).drop("ref_month")


def serviced_premium(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return this month's premium with missing service types filled from the advisors' accounts."""
    tables = InputFolder(spark, folder)
    premium_df = grid.month_premium(
        tables["premium_monthly"], AttainmentRun.on(as_of)
    ).drop("ref_month")
    return grid.fill_service_type(
        premium_df, tables["staff_users"], tables["code_lists"]
    )


def attainment_base(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the dense grid with hierarchy, channel and service type backfilled."""
    return grid.build_attainment_base(*_load_grid_inputs(spark, folder, as_of)).drop(
        "ref_month", grid.LEADS, BUCKET_SLOT_COLUMN
    )


def premium_by_period(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the ten premium measures per key for the five prior comparison periods."""
    return _load_period_measures(spark, folder, as_of, measures.PAST_PREMIUM)


def quotes_by_period(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the sixteen quote measures per key for all six comparison periods."""
    return _load_period_measures(spark, folder, as_of, measures.QUOTES)


def renewals_by_period(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return expected, offered and completed renewals per key, with the previous month's counts."""
    return _load_period_measures(spark, folder, as_of, measures.RENEWALS)


def budget_by_period(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return current brokers' motor budget for the month and for the closed months of the year."""
    return _load_period_measures(spark, folder, as_of, measures.BUDGET)


def measured_grid(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the backfilled grid with all period measures, i.e. the mart without targets."""
    sums_df, tables, run = _load_grid_inputs(
        spark, folder, as_of, measures.ALL_MEASURES
    )
    base_df = grid.build_attainment_base(sums_df, tables, run)
    return measures.with_measures(base_df, sums_df, measures.ALL_MEASURES).drop(
        "ref_month", BUCKET_SLOT_COLUMN
    )


def level_rates(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return average ticket and conversion rates at broker, advisor, branch and territory level."""
    return _load_level_metrics(spark, folder, as_of).select(LEVEL, *TARGET_KEY, *RATES)


def budget_gap(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the budget gap at all four hierarchy levels, before and after outstanding renewals."""
    gap_cols = (
        "budget",
        "premium_total",
        "gap",
        "renewal_pct",
        "renewals_due",
        "adjusted_gap",
    )
    return _load_level_metrics(spark, folder, as_of).select(
        LEVEL, *TARGET_KEY, *gap_cols
    )


def broker_rates(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each broker's rates, with zeros filled from its advisor, branch or territory."""
    levels_df = materialize(_load_level_metrics(spark, folder, as_of), "levels")
    return targets.broker_rates(levels_df).select(*TARGET_KEY, *RATES)


def funnel_targets(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the proposals and quotes each broker still needs, in total and prorated to date."""
    return _targets(spark, folder, as_of).select(*TARGET_KEY, *TARGETS)


def pace_targets(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each broker's prorated targets and the business-day counts used to compute them."""
    input_cols = ("proposals_needed", "quotes_needed", "days_elapsed", "days_total")
    return _targets(spark, folder, as_of).select(*TARGET_KEY, *input_cols, *PACES)


def targeted_base(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the backfilled grid with targets, i.e. the mart without the comparison periods."""
    return mart.build_grid_with_targets(
        *_load_grid_inputs(spark, folder, as_of, TARGET_MEASURES)
    ).drop("ref_month")


def target_pace_by_advisor(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return quotes and proposals to date, prorated targets and lagging broker counts per advisor."""
    targets_df = _targets(spark, folder, as_of)
    return targets.pace_by_advisor(targets_df).drop("ref_month")


def _load_period_measures(
    spark: SparkSession, folder: str, as_of: date, layout: PeriodMeasures
) -> DataFrame:
    wide_df = measures.by_period(
        InputFolder(spark, folder), AttainmentRun.on(as_of), layout
    )
    return wide_df.drop("ref_month")


def _load_grid_inputs(
    spark: SparkSession,
    folder: str,
    as_of: date,
    layouts: Sequence[PeriodMeasures] = (),
) -> tuple[DataFrame, InputFolder, AttainmentRun]:
    """Return the materialized key sums, input tables and run needed to build the grid."""
    tables = InputFolder(spark, folder)
    run = AttainmentRun.on(as_of)
    return measures.compute_key_sums(tables, run, layouts), tables, run


def _load_level_metrics(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    sums_df, tables, run = _load_grid_inputs(spark, folder, as_of, TARGET_MEASURES)
    base_df = grid.build_attainment_base(sums_df, tables, run)
    return targets.compute_level_metrics(base_df, sums_df, tables["code_lists"])


def _targets(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    sums_df, tables, run = _load_grid_inputs(spark, folder, as_of, TARGET_MEASURES)
    base_df = grid.build_attainment_base(sums_df, tables, run)
    return targets.funnel_targets(base_df, sums_df, tables["code_lists"], run)
