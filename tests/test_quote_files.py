"""Test loading delimited extracts. The edge-case and malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from brokerpulse.jobs.quote_files import (
    ACCEPTED_QUOTES,
    QUARANTINED_QUOTES,
    load_quote_files,
)
from brokerpulse.sources.delimited import CORRUPT_RECORD_COLUMN, write_delimited
from brokerpulse.sources.tables import StoredTable
from tests.roughen import EDGE_CASE_NAMES
from tests.support import plan_of, collect_sorted, stopping_at, table, written_frames

VALID_ROW = {
    "broker_id": 1,
    "ref_month": date(2025, 3, 1),
    "line": "Automovel  ",
    "sector": "",
    "issue_date": date(2025, 3, 9),
    "loaded_at": datetime(2025, 3, 9, 2, 30, 0, 123456),
    "root_id": "0012",
    "quote_premium_total": "-0.05",
}
HEADER = ",".join(ACCEPTED_QUOTES.columns)
EDGE_CASE_STRINGS = [
    *EDGE_CASE_NAMES,
    *(
        None,
        "null",
        "\\N",
        '"',
        '""',
        '","',
        '" "',
        ' "a" ',
        "\\",
        '\\"',
        "#a",
        "\t",
        "a\x00b",
    ),
    *("\r", "\n", "a\r\nb", "\n\n,\n", "\ufeffa", "x" * 100_000),
]


@pytest.fixture
def extracts(tmp_path):
    return tmp_path / "extracts"


def test_edge_case_values_round_trip_through_delimited_files(spark, extracts, output):
    source_df = table(
        spark,
        "quote_daily",
        [VALID_ROW | {"broker_name": text} for text in EDGE_CASE_STRINGS] * 2,
    )
    write_delimited(source_df, str(extracts))
    load_quote_files(spark, str(extracts), output)
    assert collect_sorted(
        StoredTable(spark, output, ACCEPTED_QUOTES).read()
    ) == collect_sorted(source_df)


def test_files_are_loaded_exactly_once_across_crashes_and_reruns(
    spark, extracts, output
):
    row_overrides = [
        {},
        {"sector": None, "issue_date": None},
        {"issue_date": date(2025, 3, 10)},
        {"quotes_refused": 1, "quotes_net": 1, "quotes_total": 3},
        {"quotes_refused": 1, "quotes_total": 3},
    ]
    source_df = table(
        spark, "quote_daily", [VALID_ROW | overrides for overrides in row_overrides]
    )
    write_delimited(source_df, str(extracts))
    with stopping_at("quarantined_quotes", version=1):
        load_quote_files(spark, str(extracts), output)
    for _ in range(2):
        summary_df = load_quote_files(spark, str(extracts), output)
        counts = dict(collect_sorted(summary_df, "outcome", "row_count"))
        assert counts == {"accepted": 2, "no_key": 1, "bad_date": 1, "bad_total": 1}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_record_is_quarantined_with_raw_text(
    spark, extracts, output, line_end
):
    valid_line = (
        "1,2025-03-01,Automovel,Frota,2025-03-02,2025-03-03T04:05:06" + "," * 20 + "7"
    )
    malformed_line = valid_line.replace("1,", "one,", 1)
    extracts.mkdir()
    (extracts / "day.csv").write_bytes(
        line_end.join([HEADER, malformed_line, valid_line, ""]).encode()
    )
    load_quote_files(spark, str(extracts), output, line_end)
    quarantined_df = StoredTable(spark, output, QUARANTINED_QUOTES).read()
    assert collect_sorted(quarantined_df, "outcome", CORRUPT_RECORD_COLUMN) == [
        ("malformed", malformed_line)
    ]
    assert collect_sorted(
        StoredTable(spark, output, ACCEPTED_QUOTES).read(), "quote_policies"
    ) == [(7,)]


def test_file_with_reordered_columns_is_rejected(spark, extracts, output):
    extracts.mkdir()
    reordered_header = HEADER.replace("line,sector", "sector,line")
    (extracts / "day.csv").write_text(reordered_header + "\n" + "," * 25)
    with pytest.raises(StreamingQueryException, match="header"):
        load_quote_files(spark, str(extracts), output)


def test_only_first_write_scans_full_batch(spark, extracts, output):
    write_delimited(table(spark, "quote_daily", [VALID_ROW, {}]), str(extracts))
    with written_frames() as written_dfs:
        load_quote_files(spark, str(extracts), output)
    plans = [plan_of(df) for df in written_dfs]
    assert ["Scan ExistingRDD" in plan for plan in plans] == [True, False]
    assert "InMemoryTableScan" not in "".join(plans)


@pytest.mark.parametrize(("good", "bad"), [(0, 0), (2, 0), (0, 2), (2, 2)])
def test_duplicate_and_null_rows_are_routed_to_correct_table_unchanged(
    spark, extracts, output, good, bad
):
    valid_df = table(
        spark, "quote_daily", [VALID_ROW, VALID_ROW | {"ref_month": None}] * good
    )
    null_key_rows = [
        VALID_ROW | {"line": None, "broker_name": text} for text in EDGE_CASE_STRINGS
    ]
    invalid_df = table(spark, "quote_daily", [*null_key_rows, {}] * bad)
    write_delimited(valid_df.union(invalid_df), str(extracts))
    load_quote_files(spark, str(extracts), output)
    assert collect_sorted(
        StoredTable(spark, output, ACCEPTED_QUOTES).read()
    ) == collect_sorted(valid_df)
    quarantined_df = StoredTable(spark, output, QUARANTINED_QUOTES).read()
    assert collect_sorted(quarantined_df) == [
        (*row, "no_key", None) for row in collect_sorted(invalid_df)
    ]
