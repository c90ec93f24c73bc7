"""Derive proposal and quote targets from the budget gap and sales funnel rates."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when

from brokerpulse.functions.dates import count_days, year_month
from brokerpulse.functions.months import month_start
from brokerpulse.functions.numbers import (
    COUNT,
    MONEY,
    ratio_if_positive,
    rounded_quotient,
    sums,
    sum_measures,
)
from brokerpulse.operators.levels import (
    LEVEL,
    fill_zeros_from_parents,
    aggregate_by_level,
)
from brokerpulse.operators.periods import CURRENT, PeriodMeasures
from brokerpulse.plans.attainment.measures import (
    BUDGET,
    QUOTES,
    RENEWALS,
    with_measures,
)
from brokerpulse.plans.attainment.run import AttainmentRun
from brokerpulse.sources.codes import collect_holiday_dates, get_renewal_targets
from brokerpulse.sources.schemas import QUOTE, RENEWAL, pick_columns, columns_of_type
from brokerpulse.sources.scratch import materialize

# The sectors that get targets: trucks and individual cars.
TARGET_SECTORS = ("CAMINHAO", "INDIVIDUAIS")

PARENT_LEVELS = {
    "advisor": "advisor_id",
    "branch": "branch_id",
    "territory": "territory_id",
}
UNIT_IDS = ("broker_id", *PARENT_LEVELS.values())
LEVELS = {
    "broker": UNIT_IDS,
    **{level: (id_col,) for level, id_col in PARENT_LEVELS.items()},
}
TARGET_KEY = (*UNIT_IDS, "sector")

RATES = columns_of_type("decimal(18,2)", "avg_ticket", "conversion_pct", "refusal_pct")
NEEDS = columns_of_type(
    COUNT, "proposals_needed", "quotes_base", "quotes_uplift", "quotes_needed"
)
PACES = columns_of_type("decimal(18,4)", "quotes_pace", "proposals_pace")
TARGETS = {**RATES, **NEEDS, **PACES}

_FUNNEL = pick_columns(
    QUOTE,
    "quotes_refused",
    "quotes_net",
    "quotes_total",
    "proposals_issued",
    "proposals_total",
)
_RENEWED = pick_columns(RENEWAL, "renewed", "renewed_premium")

# Period measures required to compute targets.
TARGET_MEASURES = (
    PeriodMeasures(QUOTES.name, {CURRENT: _FUNNEL}),
    PeriodMeasures(BUDGET.name, {CURRENT: {"budget": MONEY}}),
    PeriodMeasures(RENEWALS.name, {CURRENT: {"expected": COUNT, **_RENEWED}}),
)

_IS_BROKER = f"{LEVEL} = 'broker'"

# The shortfall against the renewal target, valued at the average renewal premium, and the budget
# gap net of that amount. Both are kept as exact fractions with a common denominator, so
# floating-point error cannot affect rounding when a proposal target ends in exactly .5.
_DIVISOR = "if(renewed = 0, 1, 100 * renewed)"
_RENEWALS_DUE_NUMERATOR = (
    "if(renewed = 0, 0, renewed_premium * (renewal_pct * expected - 100 * renewed))"
)
_ADJUSTED_GAP_NUMERATOR = (
    f"(budget - premium_total) * {_DIVISOR} - {_RENEWALS_DUE_NUMERATOR}"
)


def compute_level_metrics(
    grid_df: DataFrame, sums_df: DataFrame, codes_df: DataFrame
) -> DataFrame:
    """Compute monthly sums, rates and gaps per target sector at all four hierarchy levels."""
    target_sectors_df = grid_df.filter(col("sector").isin(*TARGET_SECTORS))
    enriched_df = (
        with_measures(target_sectors_df, sums_df, TARGET_MEASURES)
        .withColumn("year_month", year_month("ref_month"))
        .join(get_renewal_targets(codes_df), ["territory_id", "year_month"], "left")
    )
    aggregates = [
        *sum_measures(budget=MONEY, premium_total=MONEY, new_policy_premium=MONEY),
        *sum_measures(new_policies=COUNT, expected=COUNT),
        *sums({**_FUNNEL, **_RENEWED}),
        expr("coalesce(max(renewal_pct), 0) AS renewal_pct"),
    ]
    levels_df = aggregate_by_level(
        enriched_df, LEVELS, ["ref_month", "sector"], aggregates
    )
    return levels_df.withColumns(_rate_columns() | _gap_columns())


def broker_rates(levels_df: DataFrame) -> DataFrame:
    """Return the broker-level rows, with zero rates filled from parent levels.

    ``levels_df`` should be the materialized output of ``compute_level_metrics``.
    """
    brokers_df = levels_df.filter(_IS_BROKER)
    parents_df = levels_df.filter(f"NOT {_IS_BROKER}")
    return fill_zeros_from_parents(
        brokers_df, parents_df, PARENT_LEVELS, ["ref_month", "sector"], list(RATES)
    )


def with_needs(rates_df: DataFrame) -> DataFrame:
    """Add the proposals and quotes needed to close the budget gap to the ``broker_rates`` output.

    Each step is rounded to an integer before the next. Brokers who have exceeded their budget get
    negative values.
    """

    def compute_required_count(
        rate_col: str, numerator: str, denominator: str
    ) -> Column:
        quotient = rounded_quotient(numerator, denominator, 0)
        return when(expr(f"{rate_col} <= 0"), 0).otherwise(quotient).cast(COUNT)

    proposals_needed = compute_required_count(
        "avg_ticket", _ADJUSTED_GAP_NUMERATOR, f"avg_ticket * {_DIVISOR}"
    )
    quotes_base = compute_required_count(
        "conversion_pct", "100 * proposals_needed", "conversion_pct"
    )
    quotes_uplift = rounded_quotient("quotes_base * refusal_pct", "100", 0).cast(COUNT)
    return (
        rates_df.withColumn("proposals_needed", proposals_needed)
        .withColumn("quotes_base", quotes_base)
        .withColumn("quotes_uplift", quotes_uplift)
        .withColumn("quotes_needed", expr("quotes_base + quotes_uplift"))
    )


def with_paces(
    targets_df: DataFrame, run: AttainmentRun, holidays: Collection[date]
) -> DataFrame:
    """Add quote and proposal targets prorated by the elapsed share of the month's business days."""
    holidays = [day for day in holidays if month_start(day) in run.months]
    day_counts = {
        "days_elapsed": count_days("ref_month", "as_of", holidays=holidays),
        "days_total": count_days("ref_month", "last_day(ref_month)", holidays=holidays),
    }
    prorated_targets = {
        "quotes_pace": ratio_if_positive(
            "quotes_needed * days_elapsed", "days_total", 4
        ),
        "proposals_pace": ratio_if_positive(
            "proposals_needed * days_elapsed", "days_total", 4
        ),
    }
    return (
        targets_df.withColumn("as_of", run.as_of())
        .withColumns(day_counts)
        .withColumns(prorated_targets)
    )


def funnel_needs(
    grid_df: DataFrame, sums_df: DataFrame, codes_df: DataFrame
) -> DataFrame:
    """Compute ``funnel_targets`` without proration, so the result is independent of the as-of day."""
    levels_df = materialize(compute_level_metrics(grid_df, sums_df, codes_df), "levels")
    return with_needs(broker_rates(levels_df))


def funnel_targets(
    grid_df: DataFrame, sums_df: DataFrame, codes_df: DataFrame, run: AttainmentRun
) -> DataFrame:
    """Compute metrics and all nine target columns per broker and target sector."""
    return with_paces(
        funnel_needs(grid_df, sums_df, codes_df), run, collect_holiday_dates(codes_df)
    )


def pace_by_advisor(targets_df: DataFrame) -> DataFrame:
    """Aggregate brokers with an open target by advisor and sector, counting those behind pace."""
    is_lagging = "ifnull(quotes_total, 0) < quotes_pace OR ifnull(proposals_total, 0) < proposals_pace"
    return (
        targets_df.filter("proposals_needed > 0")
        .groupBy("ref_month", "advisor_id", "sector")
        .agg(
            count("*").alias("target_rows"),
            count_if(expr(is_lagging)).alias("lagging_rows"),
            *sum_measures(quotes_total=COUNT, proposals_total=COUNT),
            *sums(PACES),
        )
    )


def _rate_columns() -> dict[str, Column]:
    def compute_percentage(count_col: str, base_col: str) -> Column:
        # Preserve null counts for brokers. Parent rates are used as fallbacks and must not be null.
        return ratio_if_positive(
            f"100 * if({_IS_BROKER}, {count_col}, ifnull({count_col}, 0))", base_col, 2
        )

    return {
        "avg_ticket": ratio_if_positive("new_policy_premium", "new_policies", 2),
        "conversion_pct": compute_percentage("proposals_total", "quotes_net"),
        "refusal_pct": compute_percentage("proposals_issued", "quotes_refused"),
    }


def _gap_columns() -> dict[str, Column]:
    gap_sql = f"if({_IS_BROKER} OR budget > premium_total, budget - premium_total, 0)"
    return {
        "gap": expr(gap_sql).cast(MONEY),
        "renewals_due": expr(f"double({_RENEWALS_DUE_NUMERATOR}) / {_DIVISOR}"),
        "adjusted_gap": expr(f"double({_ADJUSTED_GAP_NUMERATOR}) / {_DIVISOR}"),
    }
