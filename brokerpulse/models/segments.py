"""Segment brokers by premium, policy, quote and proposal volume."""

from collections.abc import Iterable
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit

from brokerpulse.functions.months import month_start
from brokerpulse.functions.numbers import COUNT, clamped_log1p
from brokerpulse.operators.joins import union_all
from brokerpulse.plans.network import month_range_predicate
from brokerpulse.sources.schemas import columns_of_type
from brokerpulse.sources.tables import StoredTable, TableSpec

PROFILE_MONTHS = 12

# Each feature is the log-transformed sum of a measure.
PROFILE_FEATURES = {
    "x_premium": "premium_total",
    "x_policies": "policies_total",
    "x_quotes": "quotes_total",
    "x_proposals": "proposals_total",
}
SEGMENT_MEANS = TableSpec(
    "segment_means",
    {
        "ref_month": "date",
        "segment": "int",
        "brokers": COUNT,
        **columns_of_type("double", *PROFILE_FEATURES),
    },
    "ref_month",
)


def build_broker_profiles(
    premium_df: DataFrame, quotes_df: DataFrame, as_of: date
) -> DataFrame:
    """Return one feature row per broker with data in the last twelve closed months."""
    month_filter = month_range_predicate(
        month_start(as_of, -PROFILE_MONTHS), month_start(as_of, -1)
    )
    return (
        union_all(premium_df, quotes_df)
        .filter(f"broker_id IS NOT NULL AND {month_filter}")
        .groupBy("broker_id")
        .agg(
            *[
                clamped_log1p(F.sum(measure)).alias(name)
                for name, measure in PROFILE_FEATURES.items()
            ]
        )
    )


def assign_segments(
    profiles_df: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster materialized profiles with k-means, numbering segments by ascending broker size."""
    if profiles_df.limit(2).count() < 2:
        return profiles_df.withColumn("segment", lit(0))
    features_df = profiles_df.select(
        array_to_vector(array(*PROFILE_FEATURES)).alias("features")
    )
    model = KMeans(k=num_segments, seed=seed, initSteps=3, maxIter=50, tol=0.02).fit(
        features_df
    )

    def candidate_sql(segment_id: int, centroid: Iterable[float]) -> str:
        squared_diffs = [
            f"pow({name} - {coord}D, 2)"
            for name, coord in zip(PROFILE_FEATURES, centroid, strict=True)
        ]
        return (
            f"struct({' + '.join(squared_diffs)} AS distance, {segment_id} AS segment)"
        )

    centroids = sorted(model.clusterCenters(), key=sum)
    candidates = ", ".join(
        candidate_sql(segment_id, centroid)
        for segment_id, centroid in enumerate(centroids)
    )
    return profiles_df.selectExpr(
        "*", f"array_min(array({candidates})).segment AS segment"
    )


def store_segment_means(
    segmented_df: DataFrame, output: str, as_of: date
) -> StoredTable:
    """Overwrite the month's partition with each segment's broker count and feature means."""
    means_df = segmented_df.groupBy("segment").agg(
        lit(month_start(as_of)).alias("ref_month"),
        count("*").alias("brokers"),
        *[avg(name).alias(name) for name in PROFILE_FEATURES],
    )
    table = StoredTable(segmented_df.sparkSession, output, SEGMENT_MEANS)
    table.replace(means_df, [month_start(as_of)])
    return table
