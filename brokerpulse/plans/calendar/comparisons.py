"""Aggregate a measure over the six comparison periods of each month in a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    map_keys,
    struct,
)

from brokerpulse.functions.numbers import MONEY, zero_if_null, sums
from brokerpulse.operators.periods import period_month_offsets


def comparison_totals(
    fact_df: DataFrame, group_col: str, amount_col: str, aligned_january: bool = False
) -> DataFrame:
    """Return each period's month range and ``amount_col`` total per month and ``group_col``."""
    monthly_df = fact_df.groupBy(group_col, "ref_month").agg(*sums({amount_col: MONEY}))
    amount_by_month = map_from_entries(collect_list(struct("ref_month", amount_col)))
    period_total = aggregate(
        expr("sequence(first_month, last_month, INTERVAL 1 MONTH)"),
        lit(0).cast(MONEY),
        lambda acc, month: (acc + zero_if_null(col("timeline")[month])).cast(MONEY),
    )
    return (
        monthly_df.groupBy(group_col)
        .agg(amount_by_month.alias("timeline"))
        .withColumn("ref_month", explode(map_keys("timeline")))
        .select("*", inline(_periods_for_month(F.month("ref_month"), aligned_january)))
        .withColumn("first_month", add_months("ref_month", -col("first_back")))
        .withColumn("last_month", add_months("ref_month", -col("last_back")))
        .select(
            "ref_month",
            group_col,
            "period_name",
            "first_month",
            "last_month",
            period_total.alias(amount_col),
        )
    )


def _periods_for_month(month_number: Column, aligned_january: bool) -> Column:
    def build_period_array(month: int) -> Column:
        structs_sql = ", ".join(
            f"named_struct('period_name', '{name}', 'first_back', {first}, 'last_back', {last})"
            for name, (first, last) in period_month_offsets(
                month, aligned_january
            ).items()
        )
        return expr(f"array({structs_sql})")

    return element_at(
        array(*[build_period_array(month) for month in range(1, 13)]), month_number
    )
