"""Predict the probability that a new proposal is rejected in its first month.

Features use only what is known when the proposal is made, never its states or documents.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from brokerpulse.functions.numbers import clamped_log1p
from brokerpulse.functions.text import normalize_label
from brokerpulse.models import fitting
from brokerpulse.operators.joins import join_lookup
from brokerpulse.operators.ranking import top_k_per_group
from brokerpulse.plans.network import get_current_brokers
from brokerpulse.plans.proposals.vocabulary import REJECTION, get_parameter_codes

_CATEGORICAL_COLUMNS = [
    "supplement_key",
    "source_system",
    "business_line",
    "rating",
    "territory_id",
]
# Feature hashing needs no pass to learn the categories, and handles unseen and null values.
_NUM_HASHED_FEATURES = 4096


def examples(documents: DataFrame, codes: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Build one example per proposal from its first snapshot."""
    rejection_codes = get_parameter_codes(codes, REJECTION, "state_key").withColumn(
        "rejects", lit(True)
    )
    per_snapshot = (
        documents.filter("proposal_no IS NOT NULL")
        .join(rejection_codes, "state_key", "left")
        .groupBy("proposal_no", col("snapshot_key").alias("first_snapshot"))
        .agg(
            (count("rejects") > 0).cast("int").alias("rejected"),
            *[
                F.max(name).alias(name)
                for name in ("premium", "supplement_key", "broker_id")
            ],
            *[
                F.max(normalize_label(name)).alias(name)
                for name in ("source_system", "business_line")
            ],
        )
    )
    brokers = get_current_brokers(
        hierarchy, normalize_label("rating").alias("rating"), "territory_id"
    )
    first_snapshots = top_k_per_group(
        per_snapshot, ["proposal_no"], ["first_snapshot"], 1
    )
    return join_lookup(first_snapshots, brokers, ["broker_id"]).select(
        *("proposal_no", "first_snapshot", "rejected", *_CATEGORICAL_COLUMNS),
        clamped_log1p("premium").alias("premium_size"),
        isnull("premium").cast("int").alias("premium_unknown"),
    )


def fit(training_data: DataFrame) -> PipelineModel:
    encoder = FeatureHasher(
        inputCols=["premium_size", "premium_unknown", *_CATEGORICAL_COLUMNS],
        categoricalCols=_CATEGORICAL_COLUMNS,
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    return fitting.fit_classifier(training_data, "rejected", encoder)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    risk = fitting.chance().alias("risk")
    return model.transform(df).select("proposal_no", "first_snapshot", "rejected", risk)
