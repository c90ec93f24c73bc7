"""Broker families: connected components of brokers that have ever shared a root."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct

from brokerpulse.operators.components import connected_components
from brokerpulse.operators.joins import join_lookup, union_all
from brokerpulse.sources.scratch import materialize


def build_broker_families(history: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return each broker with its family's id (the lowest broker id), size and root count.

    Each broker is linked to its root's lowest broker id, so the edge count is linear in the
    number of brokers rather than quadratic.
    """
    broker_roots = union_all(history, hierarchy).select("broker_id", "root_id")
    memberships = materialize(broker_roots.distinct(), "memberships")
    lead_brokers = memberships.groupBy("root_id").agg(
        F.min("broker_id").alias("lead_id")
    )
    edges = join_lookup(memberships, lead_brokers, ["root_id"], "inner").select(
        "broker_id", "lead_id"
    )
    components = connected_components(edges).toDF("broker_id", "family_id")
    members = memberships.join(components, "broker_id", "left").withColumn(
        "family_id", coalesce("family_id", "broker_id")
    )
    families = members.groupBy("family_id").agg(
        count_distinct("broker_id").alias("family_size"),
        count_distinct("root_id").alias("root_count"),
    )
    return join_lookup(
        members.select("broker_id", "family_id").distinct(), families, ["family_id"]
    )
