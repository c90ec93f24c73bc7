"""Budget attainment, updated incrementally from the premium stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from brokerpulse.functions.numbers import MONEY, zero_if_null, sum_measures
from brokerpulse.operators.joins import union_all, semi_join
from brokerpulse.plans.network import filter_motor_budget, motor_only
from brokerpulse.plans.portfolio.scorecard import ON_TARGET_PCT, attainment_pct
from brokerpulse.sources.inputs import InputFolder
from brokerpulse.sources.schemas import columns_of_type
from brokerpulse.sources.tables import CommitMarkers, StoredTable, TableSpec
from brokerpulse.streaming.feed import Feed

_KEY = {"ref_month": "date", "broker_id": "bigint"}

BROKER_ATTAINMENT = TableSpec(
    "broker_attainment",
    {
        **_KEY,
        **columns_of_type(MONEY, "premium_total", "budget"),
        "attainment_pct": "decimal(18,1)",
        "below_target": "int",
    },
    "ref_month",
    key=tuple(_KEY),
)


def budget_attainment(inputs: InputFolder) -> Feed:
    """Build a feed that compares each broker's monthly motor premium with its budget.

    Only premium accumulates across batches. The budget is rejoined after each aggregation to avoid
    double counting.
    """

    def upsert_attainment(
        table: StoredTable, batch_df: DataFrame, markers: CommitMarkers
    ) -> None:
        months = table.partitions_of(batch_df)
        keys_df = batch_df.select(*_KEY)
        motor_budget_df = filter_motor_budget(inputs["broker_budget"]).filter(
            col("ref_month").isin(months)
        )
        budgets_df = (
            semi_join(motor_budget_df, keys_df, list(_KEY))
            .groupBy(*_KEY)
            .agg(*sum_measures(budget=MONEY))
        )
        attainment = attainment_pct("premium_total", "budget")
        updates_df = (
            union_all(table.read(months, keys_df), batch_df)
            .groupBy(*_KEY)
            .agg(*sum_measures(premium_total=MONEY))
            .join(budgets_df, list(_KEY), "left")
            .withColumns(
                {"budget": zero_if_null("budget"), "attainment_pct": attainment}
            )
            .withColumn("below_target", expr(f"int(attainment_pct < {ON_TARGET_PCT})"))
        )
        table.upsert(updates_df, marks=markers)

    motor_df = motor_only(inputs.stream("premium_monthly")).filter(
        "broker_id IS NOT NULL"
    )
    return Feed(
        motor_df.select(*_KEY, "premium_total"),
        [(BROKER_ATTAINMENT, upsert_attainment)],
    )
