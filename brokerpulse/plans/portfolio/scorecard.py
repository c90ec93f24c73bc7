"""Broker group scorecard: attainment, growth, cancellations, average ticket and warning flags.

Each metric has a monthly column and a year-to-date column with the suffix ``_ytd``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from brokerpulse.functions.numbers import MONEY, ratio_or_zero, sums
from brokerpulse.operators.levels import LEVEL, aggregate_by_level
from brokerpulse.sources.schemas import (
    CHANNEL,
    PLACEMENT,
    PORTFOLIO,
    SERVICE,
    add_suffix,
    columns_of_type,
)

# Compared with the rounded, displayed value: 99.95% is on target; a group with no budget is not.
ON_TARGET_PCT = 100

GROUP_KEY = {
    **columns_of_type("string", "root_id", "root_name"),
    **PLACEMENT,
    **CHANNEL,
    **SERVICE,
}
ATTAINMENT_RATIOS = columns_of_type("decimal(18,1)", "attainment_pct", "forecast_pct")
BOOK_RATIOS = {
    "avg_ticket": MONEY,
    **columns_of_type("decimal(18,1)", "growth_pct", "cancellation_pct"),
}
FLAGS = columns_of_type("int", "below_target", "declining")

_METRICS = {
    **PORTFOLIO,
    "avg_ticket": MONEY,
    **ATTAINMENT_RATIOS,
    **BOOK_RATIOS,
    **FLAGS,
}
_UNIT_IDS = {
    "root": "root_id",
    "advisor": "advisor_id",
    "branch": "branch_id",
    "territory": "territory_id",
}


def with_ytd_columns(columns: dict[str, str]) -> dict[str, str]:
    return {**columns, **add_suffix(columns, "_ytd")}


SCORECARD_COLUMNS = {
    **GROUP_KEY,
    "sector": "string",
    **columns_of_type("date", "ref_month", "as_of"),
    **with_ytd_columns(_METRICS),
}


def build_scorecard(portfolio: DataFrame, as_of: Column) -> DataFrame:
    """Build the scorecard with one row per month, broker group, advisor, channel and service."""
    metadata_columns = {"sector": lit(None).cast("string"), "as_of": as_of}
    return (
        portfolio.groupBy("ref_month", *GROUP_KEY)
        .agg(*sums(with_ytd_columns(PORTFOLIO)))
        .withColumns(
            metadata_columns | _build_metric_columns("") | _build_metric_columns("_ytd")
        )
        .withColumns(_build_flag_columns("") | _build_flag_columns("_ytd"))
        .selectExpr(*SCORECARD_COLUMNS)
    )


def compute_ratios_by_level(portfolio: DataFrame) -> DataFrame:
    """Compute monthly ratios at root, advisor, branch, territory and company level."""
    levels = {level: [name] for level, name in _UNIT_IDS.items()} | {"company": []}
    unit_id = coalesce(*[col(name).cast("string") for name in _UNIT_IDS.values()])
    metrics = ("premium", "budget", "attainment_pct", "growth_pct", "cancellation_pct")
    return (
        aggregate_by_level(portfolio, levels, ["ref_month"], sums(PORTFOLIO))
        .withColumns(_build_metric_columns(""))
        .select("ref_month", LEVEL, unit_id.alias("unit_id"), *metrics)
    )


def attainment_pct(premium: str, budget: str) -> Column:
    return ratio_or_zero(f"100 * {premium}", budget, 1)


def _build_metric_columns(suffix: str) -> dict[str, Column]:
    """Ratios use the sums before null becomes 0, so an unknown premium is not a fall of 100%."""
    policies, premium, cancelled, prior_year, budget, forecast = add_suffix(
        PORTFOLIO, suffix
    )
    metrics = {name: expr(f"ifnull({name}{suffix}, 0)") for name in PORTFOLIO} | {
        "avg_ticket": ratio_or_zero(premium, policies, 2),
        "attainment_pct": attainment_pct(premium, budget),
        "forecast_pct": attainment_pct(forecast, budget),
        "growth_pct": ratio_or_zero(f"100 * ({premium} - {prior_year})", prior_year, 1),
        "cancellation_pct": F.abs(ratio_or_zero(f"100 * {cancelled}", premium, 1)),
    }
    return {name + suffix: value for name, value in metrics.items()}


def _build_flag_columns(suffix: str) -> dict[str, Column]:
    return {
        f"below_target{suffix}": expr(f"int(attainment_pct{suffix} < {ON_TARGET_PCT})"),
        f"declining{suffix}": expr(f"int(growth_pct{suffix} < 0)"),
    }
