"""Distinct counts, quantiles and heavy hitters of the quote and proposal feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
)

from brokerpulse.functions.text import normalize_label
from brokerpulse.operators.joins import join_lookup, join_lookup_salted
from brokerpulse.plans.network import get_current_brokers

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A broker is a heavy hitter if it accounts for at least 1 / HEAVY_HITTER_ONE_IN of a month's rows.
HEAVY_HITTER_ONE_IN = 500

SKETCH_COLUMNS = {
    "territory_id": "bigint",
    "snapshot_key": "int",
    "proposals": "binary",
}


def estimate_quoting_roots(quotes_df: DataFrame) -> DataFrame:
    """Estimate distinct quoting roots and brokers per month and sector. Only sketches are shuffled."""

    def estimate_distinct_count(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))

    return (
        quotes_df.filter("effort_total > 0")
        .groupBy("ref_month", normalize_label("sector").alias("sector"))
        .agg(
            count("*").alias("row_count"),
            estimate_distinct_count("root_id").alias("roots_estimate"),
            estimate_distinct_count("broker_id").alias("brokers_estimate"),
        )
    )


def estimate_ticket_quantiles(quotes_df: DataFrame) -> DataFrame:
    """Estimate quantiles of premium per quote, by month and sector."""
    premium_per_quote = expr("double(quote_premium_total) / quotes_total")
    quantiles = percentile_approx(
        premium_per_quote, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        quotes_df.filter("quotes_total > 0 AND quote_premium_total > 0")
        .groupBy("ref_month", normalize_label("sector").alias("sector"))
        .agg(
            count("*").alias("row_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_quoters(quotes_df: DataFrame) -> DataFrame:
    """Return the heavy-hitter brokers in each month of the quote feed.

    The counts are exact. Grouping by two integer columns uses map-side partial aggregation, which
    is cheaper than a frequency sketch plus the second pass it needs to identify the brokers.
    """
    broker_counts_df = (
        quotes_df.filter("broker_id IS NOT NULL AND ref_month IS NOT NULL")
        .groupBy("ref_month", "broker_id")
        .agg(count("*").alias("rows_estimate"))
    )
    monthly_totals_df = broker_counts_df.groupBy("ref_month").agg(
        F.sum("rows_estimate").alias("month_rows")
    )
    return (
        join_lookup(broker_counts_df, monthly_totals_df, ["ref_month"], "inner")
        .filter(col("rows_estimate") * HEAVY_HITTER_ONE_IN >= col("month_rows"))
        .select("ref_month", "broker_id", "month_rows", "rows_estimate")
    )


def proposal_sketches(documents_df: DataFrame, hierarchy_df: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct proposals per territory and snapshot."""
    proposals_df = documents_df.filter("proposal_no IS NOT NULL")
    return (
        join_lookup_salted(
            proposals_df, get_current_brokers(hierarchy_df, "territory_id"), "broker_id"
        )
        .groupBy("territory_id", "snapshot_key")
        .agg(hll_sketch_agg("proposal_no", SKETCH_BITS).alias("proposals"))
    )


def estimate_rolling_proposals(sketches_df: DataFrame) -> DataFrame:
    """Estimate per-snapshot, rolling three-month and cumulative distinct proposals from sketches."""
    territory_window = Window.partitionBy("territory_id")
    month_index = expr("snapshot_key div 10000 * 12 + snapshot_key div 100 % 100")
    prior_months_window = territory_window.orderBy(month_index).rangeBetween(-2, -1)
    rolling_sketch = aggregate(
        collect_list("proposals").over(prior_months_window),
        col("proposals"),
        lambda acc, sketch: hll_union(acc, sketch),
    )
    cumulative_sketch = hll_union_agg("proposals").over(
        territory_window.orderBy("snapshot_key")
    )
    return sketches_df.select(
        "territory_id",
        "snapshot_key",
        hll_sketch_estimate("proposals").alias("month_estimate"),
        hll_sketch_estimate(rolling_sketch).alias("quarter_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("to_date_estimate"),
    )
