"""Read DataFrame size estimates from the optimizer without triggering a Spark job."""

from pyspark.sql import DataFrame


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate used for join planning. Sources without statistics count as huge."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a join will broadcast ``rows``, avoiding a shuffle of the other side."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
