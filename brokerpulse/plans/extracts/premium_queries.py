"""Motor premium extract queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from brokerpulse.defaults import AS_OF
from brokerpulse.functions.dates import year_month
from brokerpulse.functions.numbers import (
    COUNT,
    MONEY,
    zero_if_null,
    ratio_or_zero,
    rounded_quotient,
    sums,
    sum_where,
    sum_measures,
    truncated_quotient,
)
from brokerpulse.functions.text import deterministic_id
from brokerpulse.operators.levels import aggregate_by_level
from brokerpulse.operators.ranking import greatest_per_key, top_k_per_group
from brokerpulse.plans.attainment.targets import LEVELS, TARGET_SECTORS
from brokerpulse.plans.network import SALES_KEY, folded
from brokerpulse.sources.codes import get_renewal_targets
from brokerpulse.sources.inputs import read_table


def premium_export(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return all premium rows with accounting's column names and the as-of date."""
    return _premium(spark, folder).select(
        col("ref_month").alias("booking_month"),
        *SALES_KEY,
        col("premium_total").alias("net_premium"),
        col("policies_total").alias("policies"),
        lit(as_of).alias("as_of"),
    )


def unplaced_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Return premium rows with a broker but no territory, which rely on the hierarchy repair."""
    unassigned = _premium(spark, folder).filter(
        "territory_id IS NULL AND broker_id IS NOT NULL"
    )
    return unassigned.select("ref_month", *SALES_KEY, "branch_id", "premium_total")


def premium_unit_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a surrogate key, per-policy metrics and unexplained premium for each row."""
    components = (
        "new_policy",
        "new_endorsement",
        "renewal_policy",
        "renewal_endorsement",
    )
    component_sum = sum(
        zero_if_null(f"{component}_premium") for component in components
    )
    return _premium(spark, folder).select(
        deterministic_id(*map(col, ("ref_month", *SALES_KEY))).alias("key_id"),
        col("premium_total").cast("decimal(18,0)").alias("whole_premium"),
        rounded_quotient("premium_total", "policies_total", 2).alias(
            "premium_per_policy"
        ),
        truncated_quotient("new_endorsements", "new_policies").alias(
            "endorsements_per_policy"
        ),
        F.abs(zero_if_null("premium_total") - component_sum)
        .cast(MONEY)
        .alias("unexplained_premium"),
    )


def sales_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of motor and life premium rows."""
    keys = ("ref_month", "broker_id", "root_id")
    motor = _premium(spark, folder).selectExpr(
        "'motor' AS book", *keys, "premium_total AS premium"
    )
    life = read_table(spark, folder, "portfolio_broker")
    return motor.unionByName(life.selectExpr("'life' AS book", *keys, "premium"))


def premium_with_renewals(spark: SparkSession, folder: str) -> DataFrame:
    """Left join booked renewal premium to the renewal feed's totals by month and sales key."""
    join_keys = ["ref_month", *SALES_KEY]
    booked = (
        _premium(spark, folder)
        .groupBy(*join_keys)
        .agg(*sums({"renewal_policy_premium": MONEY}))
    )
    renewals = folded(read_table(spark, folder, "renewal_monthly")).groupBy(*join_keys)
    reported = renewals.agg(*sums({"renewed": COUNT, "renewed_premium": MONEY}))
    return booked.join(reported, join_keys, "left")


def territory_renewal_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly renewed policies per territory, with the target where one is set."""
    return (
        _premium(spark, folder)
        .groupBy("territory_id", year_month("ref_month").alias("year_month"))
        .agg(*sum_measures(renewal_policies=COUNT))
        .join(
            get_renewal_targets(read_table(spark, folder, "code_lists")),
            ["territory_id", "year_month"],
            "left",
        )
    )


def branch_premium_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each branch's premium as a percentage of the company total."""
    branches = (
        _premium(spark, folder)
        .groupBy("branch_id")
        .agg(*sum_measures(premium_total=MONEY))
    )
    return branches.withColumn(
        "company_premium", branches.agg(*sum_measures(premium_total=MONEY)).scalar()
    ).withColumn(
        "share_pct", ratio_or_zero("100 * premium_total", "company_premium", 2)
    )


def branch_sector_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Split each branch's monthly premium between target sectors and all other sectors."""
    return (
        _premium(spark, folder)
        .withColumn("targeted", col("sector").isin(*TARGET_SECTORS))
        .groupBy("ref_month", "branch_id")
        .agg(
            sum_where("targeted", "premium_total", MONEY).alias("targeted_premium"),
            sum_where("targeted IS NOT TRUE", "premium_total", MONEY).alias(
                "other_premium"
            ),
        )
    )


def branch_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average premium per policy by branch and month."""
    avg_ticket = ratio_or_zero("sum(premium_total)", "sum(policies_total)", 2)
    return (
        _premium(spark, folder)
        .groupBy("ref_month", "branch_id")
        .agg(avg_ticket.alias("avg_ticket"))
    )


def net_negative_brokers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months in which a broker's refunds exceeded its sales."""
    return _load_monthly_broker_premium(spark, folder).filter("premium_total < 0")


def best_premium_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each broker's highest-premium month, breaking ties by the latest month."""
    monthly_premium = _load_monthly_broker_premium(spark, folder)
    return greatest_per_key(
        monthly_premium, ["broker_id"], ["premium_total", "ref_month"]
    )


def producing_months(spark: SparkSession, folder: str) -> DataFrame:
    """List each broker's months with positive premium, comma-separated, for its profile."""
    months_sql = "listagg(date_format(ref_month, 'MM/yyyy'), ', ') WITHIN GROUP (ORDER BY ref_month)"
    positive_months = _load_monthly_broker_premium(spark, folder).filter(
        "premium_total > 0"
    )
    return positive_months.groupBy("broker_id").agg(expr(months_sql).alias("months"))


def sector_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Count brokers per month by their number of sectors with positive premium."""
    sector_premium = (
        _premium(spark, folder)
        .filter("broker_id IS NOT NULL")
        .groupBy("ref_month", "broker_id", "sector")
        .agg(*sum_measures(premium_total=MONEY))
        .filter("premium_total > 0")
    )
    sector_counts = sector_premium.groupBy("ref_month", "broker_id").agg(
        count("*").alias("sectors")
    )
    return sector_counts.groupBy("ref_month", "sectors").agg(
        count("*").alias("brokers")
    )


def premium_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly premium and policies at broker, advisor, branch and territory level."""
    measures = sum_measures(premium_total=MONEY, policies_total=COUNT)
    return aggregate_by_level(_premium(spark, folder), LEVELS, ["ref_month"], measures)


def top_brokers_per_advisor(
    spark: SparkSession, folder: str, top_k: int = 5
) -> DataFrame:
    """Return each advisor's ``top_k`` brokers by total premium."""
    broker_totals = (
        _premium(spark, folder)
        .filter("advisor_id IS NOT NULL AND broker_id IS NOT NULL")
        .groupBy("advisor_id", "broker_id")
        .agg(*sum_measures(premium_total=MONEY))
    )
    return top_k_per_group(
        broker_totals, ["advisor_id"], [desc("premium_total"), "broker_id"], top_k
    )


def _premium(spark: SparkSession, folder: str) -> DataFrame:
    return folded(read_table(spark, folder, "premium_monthly"))


def _load_monthly_broker_premium(spark: SparkSession, folder: str) -> DataFrame:
    broker_premium = _premium(spark, folder).filter("broker_id IS NOT NULL")
    return broker_premium.groupBy("broker_id", "ref_month").agg(
        *sum_measures(premium_total=MONEY)
    )
