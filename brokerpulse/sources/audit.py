"""Per-partition row counts for a load, collected by the write tasks."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

MAX_PARTITIONS_PER_LOAD = 10_000


class PartitionCounter:
    """Count rows per partition. Write ``self.rows`` with no further shuffle, then call ``counts``.

    In a job's final stage, Spark counts observed metrics once per task, regardless of retries.
    Observations cannot group, so this uses a frequent-items sketch, which is exact up to capacity.
    """

    def __init__(self, rows: DataFrame, partition_expr: str):
        self._observation = Observation()
        capacity = MAX_PARTITIONS_PER_LOAD
        counts_expr = expr(
            f"approx_top_k({partition_expr}, {capacity}, {capacity}) AS tally"
        )
        self.rows = rows.observe(self._observation, counts_expr)

    def counts(self, written_partitions: Collection[str]) -> dict[str, int]:
        """Return the row count for each partition created by the write."""
        if len(written_partitions) > MAX_PARTITIONS_PER_LOAD:
            raise ValueError(
                f"an audited load takes at most {MAX_PARTITIONS_PER_LOAD} partitions"
            )
        # Spark optimizes away an empty plan along with its observation.
        return dict(self._observation.get["tally"]) if written_partitions else {}
