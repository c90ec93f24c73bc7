import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from brokerpulse.sources import paths
from brokerpulse.sources.buckets import (
    BUCKET_SLOT_COLUMN,
    bucketed_copy,
    get_bucket_count,
    read_buckets,
)
from brokerpulse.sources.inputs import SchemaMismatchError, open_inputs
from brokerpulse.sources.paths import CONDITIONAL_CREATE, SharedPath
from brokerpulse.sources.schemas import INPUT_SCHEMAS
from brokerpulse.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_scratch_folder,
)
from brokerpulse.sources.tables import StoredTable, TableSpec
from brokerpulse.sources.views import DATABASE_SETTING
from tests.support import (
    SimulatedCrash,
    make_df,
    plan_of,
    collect_sorted,
    settings,
    started_jobs,
    stopping_at,
    write_inputs,
)

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
SALES_SPEC = TableSpec(
    "sales", {"month": "date", "amount": "int"}, "month", audited=True
)
STOCK_SPEC = TableSpec(
    "stock", {"month": "date", "item": "int", "amount": "int"}, "month", key=["item"]
)


def sales(spark, *rows):
    return make_df(spark, "month date, amount int", rows)


def stock(spark, *rows):
    return make_df(
        spark, "month date, item int, amount int", [(MAY, *row) for row in rows]
    )


def read_stored_rows(spark, output):
    return collect_sorted(StoredTable(spark, output, SALES_SPEC).read())


@pytest.fixture
def loaded(spark, output):
    sales_table = StoredTable(spark, output, SALES_SPEC)
    sales_table.replace(sales(spark, (MAY, 1), (JUNE, 2), (JUNE, 3)))
    return sales_table


def test_empty_initial_load_creates_table_with_schema(spark, output):
    new_table = StoredTable(spark, output, SALES_SPEC)
    with pytest.raises(FileNotFoundError):
        StoredTable.existing(spark, output, "sales")
    new_table.replace(sales(spark), [JUNE])
    df = StoredTable.existing(spark, output, "sales").read()
    assert df.dtypes == [("month", "date"), ("amount", "int")]
    assert df.isEmpty()


def test_replace_overwrites_partition_even_with_empty_input_and_audits_each_load(
    spark, output, loaded
):
    may_files = loaded.read([MAY]).inputFiles()
    loaded.replace(sales(spark, (JUNE, 4)), [JUNE])
    assert read_stored_rows(spark, output) == [(MAY, 1), (JUNE, 4)]
    loaded.replace(sales(spark), [JUNE])
    assert read_stored_rows(spark, output) == [(MAY, 1)]
    assert loaded.read().inputFiles() == may_files
    audit_rows = collect_sorted(loaded.audit())
    assert audit_rows == [
        (1, MAY, 0, 1),
        (1, JUNE, 0, 2),
        (2, JUNE, 2, 1),
        (3, JUNE, 1, 0),
    ]


def test_audit_adds_no_spark_jobs_and_counts_skewed_partitions_exactly(spark, output):
    df = spark.range(0, 20_100, 1, 5).selectExpr(
        "nullif(date_add(DATE '2025-01-01', int(sqrt(id))), DATE '2025-01-09') AS month",
        "1 amount",
    )
    jobs = {}
    for spec in (replace(SALES_SPEC, name="unaudited", audited=False), SALES_SPEC):
        sales_table = StoredTable(spark, output, spec)
        with started_jobs(spark) as jobs[spec.audited]:
            sales_table.append(df)
            sales_table.replace(df.filter("month IS NULL").limit(3))
    assert len(jobs[True]) == len(jobs[False]) > 0
    first_load_audit = [
        (1, month, 0, count)
        for month, count in collect_sorted(df.groupBy("month").count())
    ]
    assert collect_sorted(sales_table.audit()) == [*first_load_audit, (2, None, 17, 3)]


def test_audit_counts_deleted_rows_after_appends_compaction_and_commits_without_row_counts(
    spark, output, loaded
):
    loaded.append(sales(spark, (JUNE, 4)))
    commit_path = Path(f"{loaded.location}/commits/0000000002.json")
    state = json.loads(commit_path.read_text())
    commit_path.write_text(
        json.dumps({key: state[key] for key in state.keys() - {"row_counts"}})
    )
    reopened_table = StoredTable(spark, output, SALES_SPEC)
    reopened_table.append(sales(spark, (JUNE, 5)))
    reopened_table.compact(loads_per_merge=2)
    reopened_table.replace(sales(spark, (MAY, 6)), [JUNE])
    assert collect_sorted(reopened_table.audit().filter("load_no > 3")) == [
        (5, MAY, 1, 1),
        (5, JUNE, 4, 0),
    ]


def test_staged_load_is_invisible_until_committed_and_cleaned_up_on_abort(
    spark, output, loaded
):
    original_rows = read_stored_rows(spark, output)
    with loaded.staged(sales(spark, (JUNE, 8))) as load:
        assert collect_sorted(load.rows) == [(JUNE, 8)]
    with pytest.raises(SimulatedCrash), loaded.staged(sales(spark, (JUNE, 8))) as load:
        load.approved = True
        raise SimulatedCrash
    assert loaded.superseded_folders() == []
    with loaded.staged(sales(spark, (JUNE, 9)), [MAY]) as load:
        load.approved = True
        assert read_stored_rows(spark, output) == original_rows
    assert read_stored_rows(spark, output) == [(JUNE, 9)]


def test_load_can_read_partition_it_overwrites(spark, output, loaded):
    snapshot_df = loaded.read()
    loaded.replace(loaded.read([JUNE]).unionByName(sales(spark, (JUNE, 5), (None, 6))))
    assert read_stored_rows(spark, output) == [
        (None, 6),
        (MAY, 1),
        (JUNE, 2),
        (JUNE, 3),
        (JUNE, 5),
    ]
    assert collect_sorted(loaded.read([None])) == [(None, 6)]
    assert snapshot_df.count() == 3


def test_failed_or_interrupted_load_leaves_rows_and_marks_unchanged(
    spark, output, loaded
):
    failing_df = loaded.read().selectExpr(
        "month", "if(amount = 3, raise_error('bad row'), 0) amount"
    )
    with pytest.raises(SparkRuntimeException, match="bad row"):
        loaded.replace(failing_df, marks={"step": 1})
    with stopping_at("sales", version=2):
        loaded.replace(sales(spark, (JUNE, 9)), marks={"step": 1})
    assert read_stored_rows(spark, output) == [(MAY, 1), (JUNE, 2), (JUNE, 3)]
    assert StoredTable(spark, output, SALES_SPEC).marks == {}


def test_stale_writer_cannot_overwrite_newer_commit(spark, output, loaded):
    StoredTable(spark, output, SALES_SPEC).append(sales(spark, (MAY, 7)))
    with pytest.raises(FileExistsError):
        loaded.replace(sales(spark, (JUNE, 8)))
    assert read_stored_rows(spark, output) == [(MAY, 1), (MAY, 7), (JUNE, 2), (JUNE, 3)]


def run_concurrent_writers(writers):
    """Return the indices of writers that succeed when all write temp files before any commits."""
    barrier = Barrier(len(writers), timeout=120)
    original_fill = paths._fill

    def fill_and_wait(stream, text):
        original_fill(stream, text)
        barrier.wait()

    with patch.object(paths, "_fill", fill_and_wait), ThreadPoolExecutor(
        len(writers)
    ) as pool:
        errors = [
            future.exception() for future in [pool.submit(writer) for writer in writers]
        ]
    assert all(isinstance(error, FileExistsError | None) for error in errors)
    return [i for i, error in enumerate(errors) if error is None]


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    for attempt in range(40):
        path = SharedPath(spark, tmp_path / "with space" / f"{attempt}.txt")
        (winner,) = run_concurrent_writers(
            [partial(path.create_text, str(i)) for i in range(8)]
        )
        assert path.read_text() == str(winner)
    assert len(list((tmp_path / "with space").iterdir())) == 40


@pytest.mark.parametrize("load", ["append", "replace"])
def test_exactly_one_concurrent_load_commits(spark, output, loaded, load):
    write_methods = [
        getattr(StoredTable(spark, output, SALES_SPEC), load) for _ in range(2)
    ]
    (winner,) = run_concurrent_writers(
        [partial(write_methods[i], sales(spark, (MAY, 10 + i))) for i in range(2)]
    )
    assert [
        amount for _, amount in read_stored_rows(spark, output) if amount >= 10
    ] == [10 + winner]


def test_create_text_falls_back_to_rename_without_hard_links(spark, tmp_path):
    path = SharedPath(spark, tmp_path / "file")
    with patch("os.link", side_effect=PermissionError):
        path.create_text("first")
        with pytest.raises(FileExistsError):
            path.create_text("second")
    assert path.read_text() == "first"


def test_create_text_uses_conditional_create_on_object_store(spark):
    path = SharedPath(spark, "store://bucket/file")
    path._files = mock_fs = Mock(**{"hasPathCapability.return_value": True})
    path.create_text("first")
    mock_fs.createFile().must.assert_called_once_with(CONDITIONAL_CREATE, True)
    mock_fs.createFile().must().build().close.side_effect = Py4JJavaError(
        "412", Mock(_target_id="")
    )
    with pytest.raises(FileExistsError):
        path.create_text("second")
    mock_fs.rename.assert_not_called()


def test_superseded_folders_are_listed_but_not_deleted(spark, loaded):
    old_file, *_ = loaded.read([JUNE]).inputFiles()
    loaded.replace(sales(spark, (JUNE, 4)))
    (superseded_folder,) = loaded.superseded_folders()
    assert superseded_folder in old_file
    assert Path(superseded_folder).exists()


def test_partition_filter_enables_partition_pruning(loaded):
    plan = plan_of(loaded.read().filter(col("month") == MAY))
    assert "PartitionFilters: [isnotnull(month" in plan


def test_upsert_replaces_by_key_and_compaction_preserves_rows(spark, output):
    stock_table = StoredTable(spark, output, STOCK_SPEC)
    stock_table.upsert(stock(spark, (1, 1), (2, 1), (2, 2), (None, 1), (3, 1)))
    stock_table.upsert(stock(spark, (2, 3), (None, 2)), removed=stock(spark, (2, 1)))
    stock_table.compact(loads_per_merge=2)
    base_files = set(stock_table.read().inputFiles())
    stock_table.upsert(stock(spark), removed=stock(spark, (1, 1), (3, 1)))
    for amount in (4, 5):
        stock_table.upsert(stock(spark, (3, amount)))
    expected = [(MAY, None, 2), (MAY, 2, 3), (MAY, 3, 5)]
    assert collect_sorted(stock_table.read()) == expected
    stock_table.compact(loads_per_merge=3)
    compacted_df = StoredTable.existing(spark, output, "stock").read()
    assert collect_sorted(compacted_df) == expected
    assert (
        base_files < set(compacted_df.inputFiles())
        and len(compacted_df.inputFiles()) == 2
    )


def test_appended_loads_are_compacted_by_generation(spark, output):
    sales_table = StoredTable(spark, output, SALES_SPEC)
    file_counts = []
    for amount in range(4):
        sales_table.append(sales(spark, (MAY, amount)), marks={"step": amount})
        sales_table.compact(loads_per_merge=2)
        file_counts.append(len(sales_table.read().inputFiles()))
    assert file_counts == [1, 1, 2, 1]
    assert read_stored_rows(spark, output) == [(MAY, amount) for amount in range(4)]
    assert sales_table.marks == {"step": 3}


def test_catalog_views_return_each_current_row_once(spark, tmp_path):
    output = str(tmp_path / "anna's output")
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path}/database'")
    unkeyed_table, keyed_table = (
        StoredTable(spark, output, spec) for spec in (SALES_SPEC, STOCK_SPEC)
    )
    with settings(spark, {DATABASE_SETTING: "published"}):
        unkeyed_table.replace(sales(spark))
        assert collect_sorted(spark.table("published.sales")) == []
        for amount in (1, 2):
            unkeyed_table.replace(sales(spark, (JUNE, amount), (None, amount)))
            keyed_table.upsert(
                stock(spark, (0, amount), (amount, amount)),
                removed=stock(spark, (1, 1)),
            )
    assert collect_sorted(spark.table("published.sales")) == [(None, 2), (JUNE, 2)]
    assert collect_sorted(spark.table("published.stock")) == [(MAY, 0, 2), (MAY, 2, 2)]


def test_opening_table_with_mismatched_schema_raises(spark, output, loaded):
    with pytest.raises(SchemaMismatchError):
        StoredTable(
            spark,
            output,
            replace(SALES_SPEC, columns={"month": "date", "amount": "bigint"}),
        )


def test_input_schema_validation_reports_all_errors(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "inputs")
    assert dict(open_inputs(spark, input_dir)).keys() == INPUT_SCHEMAS.keys()
    budget_table = pq.read_table(f"{input_dir}/broker_budget.parquet").drop_columns(
        "unit"
    )
    invalid_table = budget_table.set_column(
        0, "broker_id", budget_table["broker_id"].cast("string")
    )
    pq.write_table(invalid_table, f"{input_dir}/broker_budget.parquet")
    expected_message = (
        "broker_id should be bigint but is string; broker_budget.unit should be string"
    )
    with pytest.raises(SchemaMismatchError, match=expected_message):
        open_inputs(spark, input_dir)["broker_budget"]
    with pytest.raises(SchemaMismatchError, match="quote_daily is missing"):
        open_inputs(spark, str(tmp_path))["quote_daily"]


def test_database_inputs_are_cast_to_declared_schema(spark):
    query = (
        "SELECT 'x' extra, 7 broker_id, '2025-06-01' ref_month, 'a' unit, 'b' sector"
    )
    spark.sql(f"{query}, 1.5D budget").createOrReplaceGlobalTempView("broker_budget")
    budget_df = open_inputs(spark, "database:global_temp")["broker_budget"]
    assert dict(budget_df.dtypes) == INPUT_SCHEMAS["broker_budget"]
    assert collect_sorted(budget_df) == [(7, JUNE, "a", "b", 1.5)]


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(shared_folder.removeprefix("file:") in file for file in files)


def test_bucketed_copies_join_without_shuffle_and_leave_catalog_unchanged(
    spark, tmp_path
):
    original_tables = spark.catalog.listTables()
    folder = f"{tmp_path}/anna's 100% copy"
    df = (
        spark.range(1000)
        .selectExpr(f"id AS {BUCKET_SLOT_COLUMN}", "id + 1 AS next")
        .repartition(3, BUCKET_SLOT_COLUMN)
    )
    bucketed_df = bucketed_copy(df, folder, 3)
    reloaded_df = read_buckets(
        spark, folder, df.schema.toDDL(), get_bucket_count(bucketed_df)
    )
    joined_df = bucketed_df.hint("merge").join(reloaded_df, BUCKET_SLOT_COLUMN)
    assert collect_sorted(joined_df) == [
        (slot, slot + 1, slot + 1) for slot in range(1000)
    ]
    assert "Exchange" not in plan_of(joined_df)
    assert (
        len(bucketed_df.inputFiles()) == len(list(Path(folder).glob("*.parquet"))) == 3
    )
    assert spark.catalog.listTables() == original_tables


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_scratch_folder(master):
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(mock_spark, "anything")
