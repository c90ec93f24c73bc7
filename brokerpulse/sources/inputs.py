"""Readers that apply the declared schemas to the input tables."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from brokerpulse.sources.paths import SharedPath
from brokerpulse.sources.schemas import INPUT_SCHEMAS, build_cast_exprs, to_ddl

# Plans and jobs with many inputs look them up by name. A plain dict of DataFrames also works.
Tables = Mapping[str, DataFrame]

DATABASE_PREFIX = "database:"


class SchemaMismatchError(ValueError):
    """Raised when a table does not match its declared schema."""


class _BaseInputs(Tables):
    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(INPUT_SCHEMAS)


class InputDatabase(_BaseInputs):
    """Inputs backed by tables or views in a database of any Spark catalog, including JDBC.

    Columns are cast to their declared types. Reading a table with a missing column raises an error.
    """

    def __init__(self, spark: SparkSession, database: str):
        self._spark = spark
        self._database = database

    def __getitem__(self, name: str) -> DataFrame:
        cast_exprs = build_cast_exprs(INPUT_SCHEMAS[name])
        return self._spark.table(f"{self._database}.{name}").selectExpr(*cast_exprs)


class InputFolder(_BaseInputs):
    """Inputs backed by a folder with one Parquet file or directory, ``<table>.parquet``, per table.

    ``files_per_batch`` limits the number of files per micro-batch when a table is streamed.

    Reading with a declared schema silently fills a missing column with nulls. If ``checked`` is
    true, each table's files are validated against its schema on first read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        files_per_batch: int | None = None,
        checked: bool = False,
    ):
        self._spark = spark
        self._to_check = set(INPUT_SCHEMAS) if checked else set()
        self._files_per_batch = files_per_batch
        self._folder = SharedPath(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        columns = INPUT_SCHEMAS[name]
        if name in self._to_check:
            self._check(name)
            self._to_check.remove(name)
        return self._spark.read.schema(to_ddl(columns)).parquet(
            str(self._location(name))
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table's existing and newly arriving files as a streaming DataFrame."""
        reader = self._spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name]))
        if self._files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        location = self._location(name)
        if location.is_file():
            # The streaming file source accepts a directory or a glob, but not a single file path.
            location = self._folder / f"{{{name}}}.parquet"
        return reader.parquet(str(location))

    def _check(self, name: str) -> None:
        location = self._location(name)
        if not location.exists():
            raise SchemaMismatchError(f"{name} is missing")
        actual_types = dict(self._spark.read.parquet(str(location)).dtypes)
        mismatches = [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in INPUT_SCHEMAS[name].items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError("; ".join(mismatches))

    def _location(self, name: str) -> SharedPath:
        return self._folder / f"{name}.parquet"


def open_inputs(spark: SparkSession, source: str) -> Tables:
    """Open the inputs in a folder or in ``database:NAME``. Each schema is validated on read."""
    if str(source).startswith(DATABASE_PREFIX):
        return InputDatabase(spark, source.removeprefix(DATABASE_PREFIX))
    return InputFolder(spark, source, checked=True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return InputFolder(spark, folder)[name]


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]
