"""Monthly advisor dashboard, built from the catalog views of the persisted outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trunc

from brokerpulse.functions.numbers import COUNT, MONEY, sum_measures
from brokerpulse.operators.joins import union_all


def build_advisor_dashboard(
    spark: SparkSession, database: str, users: DataFrame
) -> DataFrame:
    """Aggregate motor, life and alert totals per month and advisor in the mart or scorecard.

    ``database`` contains the output views. Rows with a null advisor form one group, which has no
    publications. ``as_of`` is the earliest as-of date among the aggregated rows.
    """

    def read_business_line(view: str, line: str, premium_col: str) -> DataFrame:
        return spark.table(f"{database}.{view}").selectExpr(
            *("ref_month", "advisor_id", "as_of", f"1 AS {line}_rows"),
            *(f"{premium_col} AS {line}_premium", f"budget AS {line}_budget"),
        )

    outbox = spark.table(f"{database}.publication")
    variables = spark.table(f"{database}.publication_variable")
    return (
        union_all(
            read_business_line("attainment", "motor", "premium_total"),
            read_business_line("portfolio_root", "life", "premium"),
            _count_alerts_per_account(outbox, variables, users),
        )
        .groupBy("ref_month", "advisor_id")
        .agg(
            F.min("as_of").alias("as_of"),
            *sum_measures(motor_rows=COUNT, motor_premium=MONEY, motor_budget=MONEY),
            *sum_measures(life_rows=COUNT, life_premium=MONEY, life_budget=MONEY),
            *sum_measures(publications=COUNT, variable_rows=COUNT),
        )
        .filter("motor_rows + life_rows > 0")
    )


def _count_alerts_per_account(
    outbox: DataFrame, variables: DataFrame, users: DataFrame
) -> DataFrame:
    """Count monthly publications and variable rows for each account linked to an advisor."""
    variable_counts = variables.groupBy("publication_id").agg(
        count("*").alias("variable_rows")
    )
    accounts = users.filter("tax_id IS NOT NULL").selectExpr(
        "user_id", "tax_id AS advisor_id"
    )
    return (
        outbox.join(variable_counts, "publication_id", "left")
        .groupBy(trunc("created_at", "month").alias("ref_month"), "user_id")
        .agg(count("*").alias("publications"), *sum_measures(variable_rows=COUNT))
        .join(accounts, "user_id")
    )
