"""Tests that small batches read and write only a small part of a table. Data is synthetic."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from brokerpulse.jobs.proposals import replace_documents, upsert_snapshots
from brokerpulse.sources.inputs import InputFolder
from brokerpulse.sources.schemas import INPUT_SCHEMAS, build_cast_exprs
from brokerpulse.sources.tables import ROWS_PER_PAGE, StoredTable, TableSpec
from brokerpulse.streaming import proposals
from tests.support import (
    make_df,
    collect_sorted,
    count_rows_scanned,
    write_inputs,
    written_frames,
)

STORED_ROWS = 200_000
LEDGER = TableSpec(
    "ledger",
    {"year": "int", "id": "bigint", "amount": "int"},
    "year",
    key=["id"],
    sorted_by="id",
)
CODES = [
    {"code": 1, "list_name": "parameter", "code_name": "PROPUESTA"},
    {"code": 2, "list_name": "parameter", "code_name": "COTIZACION"},
    {"code": 3, "list_name": "parameter", "code_name": "RECHAZADA"},
    {"code": 3, "list_name": "quote_state", "code_name": "CANCELADA"},
    {"code": 4, "list_name": "quote_state", "code_name": "EMITIDA"},
]


def make_shuffled_even_ids(spark):
    """Return even IDs out of order, so that any clustering comes from the table's own sort."""
    return spark.range(STORED_ROWS).selectExpr(f"id * 7919 % {STORED_ROWS} * 2 AS id")


def ids(spark, *values):
    return make_df(spark, "id bigint", [(value,) for value in values])


def entries(ids_df, amount):
    return ids_df.selectExpr("2025 AS year", "id", f"{amount} AS amount")


def documents(ids_df, snapshot_key=20250531, document_key=1, state_key=4):
    column_exprs = {
        **dict.fromkeys(INPUT_SCHEMAS["proposal_fact"], "NULL"),
        **{"proposal_no": "id", "quote_no": "id", "issued_at": "'2025-05-20 10:00:00'"},
        **{
            "source_system": "'CORE'",
            "business_line": "'AUT'",
            "snapshot_key": snapshot_key,
        },
        **{"document_key": document_key, "state_key": state_key},
    }
    projected_df = ids_df.selectExpr(
        *[f"{expr} AS {name}" for name, expr in column_exprs.items()]
    )
    return projected_df.selectExpr(*build_cast_exprs(INPUT_SCHEMAS["proposal_fact"]))


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    stored_table = StoredTable(spark, str(tmp_path_factory.mktemp("skipping")), LEDGER)
    stored_table.upsert(
        entries(make_shuffled_even_ids(spark).union(ids(spark, None)), 1)
    )
    return stored_table


@pytest.mark.parametrize(
    ("wanted", "pages"),
    [
        ([123_456], 1),
        ([None], 1),
        ([10, 12, 200_000, 399_990], 3),
        ([123_457], 0),
        ([], 0),
    ],
    ids=["one key", "null", "far apart", "absent but within a page's range", "none"],
)
def test_key_lookup_scans_only_matching_pages(spark, ledger, wanted, pages):
    result_df = ledger.read(keys=ids(spark, *wanted))
    assert count_rows_scanned([result_df], "/ledger/") <= pages * ROWS_PER_PAGE
    assert collect_sorted(result_df, "id") == [
        (key,) for key in wanted if not (key or 0) % 2
    ]


def test_adding_sort_key_falls_back_to_full_scan_of_existing_files(spark, output):
    StoredTable(spark, output, replace(LEDGER, sorted_by=None)).upsert(
        entries(make_shuffled_even_ids(spark), 1)
    )
    stored_table = StoredTable(spark, output, LEDGER)
    stored_table.upsert(
        entries(ids(spark, 100_000), 2), removed=entries(ids(spark, 200_000), 1)
    )
    result_df = stored_table.read(keys=ids(spark, 100_000, 200_000, 300_000))
    assert count_rows_scanned([result_df], "/ledger/") >= STORED_ROWS
    assert collect_sorted(result_df, "id", "amount") == [(100_000, 2), (300_000, 1)]


def test_single_proposal_upsert_reads_one_page_and_writes_one_row(spark, output):
    upsert_snapshots(
        spark, {"proposal_fact": documents(make_shuffled_even_ids(spark))}, output
    )
    next_inputs = {"proposal_fact": documents(ids(spark, 5_000), 20250630, state_key=3)}
    with written_frames() as written_dfs:
        state_df = upsert_snapshots(spark, next_inputs, output).read()
    assert count_rows_scanned(written_dfs, "/proposal_state/") == ROWS_PER_PAGE
    assert [df.count() for df in written_dfs] == [1]
    state_counts_df = state_df.groupBy("state_key", "snapshot_count").count()
    assert collect_sorted(state_counts_df) == [(3, 2, 1), (4, 1, STORED_ROWS - 1)]


def test_replace_documents_scans_no_stored_rows_and_writes_only_replacements(
    spark, output
):
    replace_documents(spark, documents(make_shuffled_even_ids(spark)), output)
    with written_frames() as written_dfs:
        stored_df = replace_documents(
            spark, documents(ids(spark, 5_000), 20250630), output
        ).read()
    assert count_rows_scanned(written_dfs, "/proposal_documents/") == 0
    assert [df.count() for df in written_dfs] == [1]
    counts_by_snapshot = collect_sorted(stored_df.groupBy("snapshot_key").count())
    assert counts_by_snapshot == [(20250531, STORED_ROWS - 1), (20250630, 1)]


@pytest.mark.parametrize(
    ("feed", "first", "then", "changed"),
    [
        (
            proposals.live_status,
            {},
            {"document_key": 2, "state_key": 3},
            "status = 'RECUSADA'",
        ),
        (proposals.quote_conversions, {"document_key": 2}, {}, "converted"),
    ],
)
def test_single_document_micro_batch_reads_one_page_per_scan(
    spark, tmp_path, output, feed, first, then, changed
):
    input_dir = tmp_path / "inputs"
    (input_dir / "proposal_fact.parquet").mkdir(parents=True)
    codes = pq.read_table(
        f"{write_inputs(tmp_path, code_lists=CODES)}/code_lists.parquet"
    )
    pq.write_table(codes, input_dir / "code_lists.parquet")

    def ingest_batch(name, batch_df):
        pq.write_table(
            batch_df.toArrow(), input_dir / "proposal_fact.parquet" / f"{name}.parquet"
        )
        return feed(InputFolder(spark, str(input_dir))).run(output)

    ingest_batch("month", documents(make_shuffled_even_ids(spark), **first))
    with written_frames() as written_dfs:
        result_df = ingest_batch("one", documents(ids(spark, 5_000), **then))
    assert count_rows_scanned(written_dfs, "/output/") // ROWS_PER_PAGE == 3
    assert collect_sorted(result_df.filter(changed), "quote_no") == [(5_000,)]
    assert result_df.count() == STORED_ROWS
