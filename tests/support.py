"""Helpers for building small test inputs and comparing results."""

import math
import re
import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from decimal import Decimal
from io import StringIO
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brokerpulse.sources.paths import SharedPath
from brokerpulse.sources.schemas import INPUT_SCHEMAS, to_ddl

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings.

    Keys omitted from a mapping become nulls. Decimal columns accept plain numbers.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            dict(row)
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    for record in records:
        for name, value in record.items():
            if pa.types.is_decimal(arrow_schema.field(name).type) and value is not None:
                record[name] = Decimal(str(value))
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    return make_df(spark, to_ddl(INPUT_SCHEMAS[name]), rows)


def write_inputs(input_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write the input tables as Parquet and return their directory. Omitted tables are empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS.keys() | rows.keys():
        input_table = arrow_table(to_ddl(INPUT_SCHEMAS[name]), rows.get(name, ()))
        pq.write_table(input_table, input_dir / f"{name}.parquet")
    return str(input_dir)


def collect_sorted(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, nulls first."""
    return sort_rows(tuple(row) for row in result.select(*columns or ["*"]).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def floats_last_key(row: tuple) -> list[tuple]:
        exact = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact + [(value,) for value in row if isinstance(value, float)]

    return sorted(rows, key=floats_last_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert multiset equality, comparing floats within a tolerance and other values exactly."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's output for ``sql`` over ``input_dir``."""
    with duckdb_over(input_dir) as conn:
        expected = conn.sql(sql)
        dtypes = [
            _SPARK_TYPES.get(dtype, dtype)
            for dtype in (str(t).lower() for t in expected.types)
        ]
        assert result.dtypes == list(zip(expected.columns, dtypes, strict=True))
        assert_same_rows(collect_sorted(result), expected.fetchall())


def plan_of(result: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``result`` is collected."""
    with redirect_stdout(StringIO()) as stdout:
        result.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written as Parquet inside the block, including bucketed tables."""
    written_dfs = []

    def patch_writer(method_name: str) -> AbstractContextManager:
        original_write = getattr(DataFrameWriter, method_name)

        def capture_and_write(
            writer: DataFrameWriter, *args: object, **kwargs: object
        ) -> None:
            written_dfs.append(writer._df)
            original_write(writer, *args, **kwargs)

        return patch.object(DataFrameWriter, method_name, capture_and_write)

    with patch_writer("parquet"), patch_writer("saveAsTable"):
        yield written_dfs


def collect_plan_nodes(result: DataFrame) -> list:
    """Execute ``result`` and return each operator in its executed plan once."""
    result.collect()
    nodes = []
    stack = [result._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            nodes.append(node)
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


def count_rows_scanned(dfs: Iterable[DataFrame], path_fragment: str) -> int:
    """Count the rows that ``dfs`` scan from files whose path contains ``path_fragment``."""
    matching_dfs = [df for df in dfs if path_fragment in " ".join(df.inputFiles())]
    return sum(
        node.metrics().apply("numOutputRows").value()
        for df in matching_dfs
        for node in collect_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
        and path_fragment in node.relation().location().rootPaths().toString()
    )


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the ids of Spark jobs run inside the block. The list is populated on exit."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


@contextmanager
def write_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the executed plan of each file write in the block. The list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    with started_jobs(spark) as job_ids:
        yield plans
    recent_executions = status_store.executionsList().takeRight(100)
    for execution in map(recent_executions.apply, range(recent_executions.size())):
        plan = execution.physicalPlanDescription()
        if "WriteFiles" in plan and any(map(execution.jobs().contains, job_ids)):
            plans.append(plan.partition("\n\n")[0].partition("== Initial Plan ==")[0])


@contextmanager
def rows_shuffled(spark: SparkSession, column: str) -> Iterator[list[int]]:
    """Capture the row count of each shuffle in the block whose input includes ``column``.

    The list is populated on exit.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    counts = []
    start_time = time.time()
    yield counts
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    for execution in _scala_seq_to_list(status_store.executionsList().takeRight(100)):
        if execution.submissionTime() < start_time * 1000:
            continue
        plan = execution.physicalPlanDescription()
        execution_id = execution.executionId()
        metric_pairs = status_store.executionMetrics(execution_id).toList()
        metrics_by_id = {
            pair._1(): pair._2() for pair in _scala_seq_to_list(metric_pairs)
        }
        for node in _scala_seq_to_list(status_store.planGraph(execution_id).allNodes()):
            arguments = re.escape(node.desc().removeprefix("Exchange "))
            if re.search(
                rf"Exchange\nInput .*\b{column}#.*\nArguments: {arguments}", plan
            ):
                counts += [
                    int(metrics_by_id.get(metric.accumulatorId(), "0").replace(",", ""))
                    for metric in _scala_seq_to_list(node.metrics())
                    if metric.name() == "shuffle records written"
                ]


def fetch_sql_rows(input_dir: str, sql: str) -> list[tuple]:
    with duckdb_over(input_dir) as conn:
        return conn.sql(sql).fetchall()


@contextmanager
def duckdb_over(input_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as conn:
        for path in Path(input_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        yield conn


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(table_name: str, version: int) -> Iterator[None]:
    """Inject and expect a crash after a load writes its files but before it commits ``version``."""
    create_text = SharedPath.create_text

    def create_or_crash(path: SharedPath, text: str) -> None:
        if str(path).endswith(f"/{table_name}/commits/{version:010d}.json"):
            raise SimulatedCrash("stopped for the test")
        create_text(path, text)

    with patch.object(SharedPath, "create_text", create_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped for the test"
        ):
            yield


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return actual == expected
