"""Life portfolio queries. See ``jobs.queries.portfolio_scorecard`` for the stored scorecard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brokerpulse.defaults import AS_OF
from brokerpulse.functions.months import month_start
from brokerpulse.plans.portfolio import scorecard, trends
from brokerpulse.sources.inputs import read_table
from brokerpulse.sources.schemas import PORTFOLIO


def get_portfolio_totals(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each broker group's policies, premium, cancellations, budget and forecast."""
    return _select_scorecard_metrics(spark, folder, as_of, PORTFOLIO)


def get_attainment_ratios(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each broker group's premium and forecast as percentages of its budget."""
    return _select_scorecard_metrics(spark, folder, as_of, scorecard.ATTAINMENT_RATIOS)


def get_portfolio_ratios(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each broker group's average ticket, year-over-year growth and cancellation rate."""
    return _select_scorecard_metrics(spark, folder, as_of, scorecard.BOOK_RATIOS)


def get_performance_flags(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each broker group's below-budget and declining-premium flags."""
    return _select_scorecard_metrics(spark, folder, as_of, scorecard.FLAGS)


def get_portfolio_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly portfolio ratios at root, advisor, branch, territory and company level."""
    return scorecard.compute_ratios_by_level(_read_portfolio(spark, folder))


def get_below_target_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return broker groups that were below budget for three or more consecutive months."""
    return trends.find_below_target_streaks(_read_portfolio(spark, folder))


def check_portfolio_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Find source YTD premiums that don't reconcile with the broker's monthly premiums."""
    return trends.find_ytd_mismatches(_read_portfolio(spark, folder))


def get_root_premium_trend(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit a linear trend to each broker group's premium over the last twelve closed months."""
    return trends.fit_premium_trend(_read_portfolio(spark, folder), as_of)


def _read_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "portfolio_broker")


def _select_scorecard_metrics(
    spark: SparkSession, folder: str, as_of: date, metrics: dict[str, str]
) -> DataFrame:
    month_portfolio = _read_portfolio(spark, folder).filter(
        col("ref_month") == month_start(as_of)
    )
    month_scorecard = scorecard.build_scorecard(month_portfolio, lit(as_of))
    return month_scorecard.selectExpr(
        *scorecard.GROUP_KEY, *scorecard.with_ytd_columns(metrics)
    )
