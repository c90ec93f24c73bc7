"""Expose stored tables as Spark catalog views, so plain SQL can query their current snapshots."""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

from brokerpulse.sources.paths import SharedPath
from brokerpulse.sources.schemas import Columns, to_ddl
from brokerpulse.sources.scratch import create_scratch_folder

# If this session config names a database, every commit refreshes its table's view in that database.
DATABASE_SETTING = "spark.brokerpulse.outputDatabase"


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create an empty database in the session's catalog, in a scratch folder. Return its name."""
    name = f"brokerpulse_{label}_{uuid4().hex}"
    location = SharedPath(spark, create_scratch_folder(spark, label)).qualified()
    spark.sql(f"CREATE DATABASE {name} LOCATION {quoted(location)}")
    return name


def register_partitions(
    spark: SparkSession,
    table: str,
    columns: Columns,
    partition_cols: Sequence[str],
    data_path: SharedPath,
    partition_folders: Mapping[tuple, str],
) -> None:
    """Create an external table over ``data_path`` if needed and add any missing partitions."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({to_ddl(columns)}) USING parquet"
        f" PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {quoted(data_path.qualified())}"
    )
    partition_clauses = [
        f"PARTITION ({', '.join(map('{} = {}'.format, partition_cols, map(quoted, values)))})"
        f" LOCATION {quoted(SharedPath(spark, folder).qualified())}"
        for values, folder in partition_folders.items()
    ]
    if partition_clauses:
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )


def partition_predicate(
    partition_cols: Sequence[str], partitions: Sequence[tuple]
) -> str:
    """Build a SQL predicate that matches rows in any of ``partitions``."""

    def null_safe_equals(column: str, value: str | None) -> str:
        return f"{column} IS NULL" if value is None else f"{column} = {quoted(value)}"

    predicates = (
        " AND ".join(map(null_safe_equals, partition_cols, values))
        for values in partitions
    )
    return " OR ".join(predicates) or "false"


def quoted(text: str | None) -> str:
    """Return ``text`` as an escaped SQL string literal, or ``NULL`` for None."""
    return (
        "NULL"
        if text is None
        else "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
    )
