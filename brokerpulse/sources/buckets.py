"""Bucketed Parquet copies for shuffle-free joins.

Rows are bucketed by a single bigint slot column. Spark stores bucketing metadata only in its
catalog, so each copy is registered as an external table just long enough to open it.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from brokerpulse.operators.sizes import estimated_bytes
from brokerpulse.sources.paths import SharedPath
from brokerpulse.sources.scratch import materialize
from brokerpulse.sources.views import quoted
from brokerpulse.sources.writers import unsorted_writes

BUCKET_SLOT_COLUMN = "_slot"
# Sets the database for temporary tables, for users who cannot create tables in the default one.
DATABASE_SETTING = "spark.brokerpulse.scratchDatabase"

_INPUT_BYTES_PER_BUCKET = 16 << 20


def estimate_bucket_count(inputs: Iterable[DataFrame]) -> int:
    """Estimate buckets from input size: at least one per core, capped by shuffle and bucket limits."""
    inputs = list(inputs)
    spark = inputs[0].sparkSession
    buckets_by_size = math.ceil(
        sum(map(estimated_bytes, inputs)) / _INPUT_BYTES_PER_BUCKET
    )
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    max_buckets = min(int(spark.conf.get(key)) for key in limit_keys)
    return min(max(buckets_by_size, spark.sparkContext.defaultParallelism), max_buckets)


def round_to_core_multiple(spark: SparkSession, buckets: int) -> int:
    """Round down to a multiple of the core count to avoid idle cores in the last task wave."""
    return buckets - buckets % min(spark.sparkContext.defaultParallelism, buckets)


def materialize_buckets(rows: DataFrame, label: str, buckets: int) -> DataFrame:
    """Materialize ``rows`` as bucketed Parquet using ``bucketed_copy``."""
    with unsorted_writes(rows.sparkSession):
        return materialize(rows, label, partial(bucketed_copy, buckets=buckets))


def bucketed_copy(rows: DataFrame, location: str, buckets: int) -> DataFrame:
    """Write ``rows`` to a new directory and read them back with one partition per bucket.

    The write does not shuffle: each task creates one file per bucket it has rows for. The input
    should therefore use ``repartition(buckets, BUCKET_SLOT_COLUMN)`` or have one slot per task.
    """
    spark = rows.sparkSession
    writer = rows.withMetadata(BUCKET_SLOT_COLUMN, {"buckets": buckets}).write.bucketBy(
        buckets, BUCKET_SLOT_COLUMN
    )
    with _temporary_table(spark) as table:
        writer.saveAsTable(
            table, "parquet", path=SharedPath(spark, location).qualified()
        )
        return spark.table(table)


def read_buckets(
    spark: SparkSession, location: str, schema: str, buckets: int
) -> DataFrame:
    """Read data written by ``bucketed_copy`` in this or another Spark application."""
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema}) USING parquet CLUSTERED BY ({BUCKET_SLOT_COLUMN})"
            f" INTO {buckets} BUCKETS LOCATION {quoted(SharedPath(spark, location).qualified())}"
        )
        return spark.table(table)


def get_bucket_count(bucketed_df: DataFrame) -> int:
    """Return the bucket count of a ``bucketed_copy``, so the other side of a join can match it."""
    return bucketed_df.schema[BUCKET_SLOT_COLUMN].metadata["buckets"]


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table dropped on exit. Its files and DataFrames remain valid."""
    database = spark.conf.get(DATABASE_SETTING, "spark_catalog.default")
    table = f"{database}.brokerpulse_buckets_{uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
