"""Monthly broker panel data for building lag features relative to each target month."""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, explode, expr

from brokerpulse.functions.dates import date_array, month_index
from brokerpulse.functions.months import month_range, month_start
from brokerpulse.functions.numbers import sums, sum_where
from brokerpulse.plans.network import month_range_predicate
from brokerpulse.sources.schemas import Columns

LOOKBACK_MONTHS = 12


def group_lagged_months(
    fact: DataFrame, measures: Columns, first_month: date, last_month: date
) -> GroupedData:
    """Group monthly sums by broker and ``target_month``, from ``first_month`` to ``last_month``.

    Within a group, ``lag`` is 0 for the target month, which provides the label, and 1 to 12 for the
    preceding months. Features may use only the preceding months.
    """
    return (
        fact.filter("broker_id IS NOT NULL")
        .filter(
            month_range_predicate(
                month_start(first_month, -LOOKBACK_MONTHS), last_month
            )
        )
        .groupBy("broker_id", "ref_month")
        .agg(*sums(measures))
        # Repartition before exploding by target month so that each row is shuffled only once.
        .repartition("broker_id")
        .withColumn(
            "target_month", explode(date_array(month_range(first_month, last_month)))
        )
        .withColumn("lag", month_index("target_month") - month_index("ref_month"))
        .filter(col("lag").between(0, LOOKBACK_MONTHS))
        .groupBy("broker_id", "target_month")
    )


def lag_total(measure: str, kind: str, min_lag: int, max_lag: int) -> Column:
    """Sum ``measure`` over an inclusive range of lags, returning 0 if there are no values."""
    return sum_where(f"lag BETWEEN {min_lag} AND {max_lag}", measure, kind)


def months_known(condition: str) -> Column:
    """Return the largest positive lag at which the SQL ``condition`` holds, or null if none."""
    return expr(f"max(lag) FILTER (WHERE lag > 0 AND {condition})")
