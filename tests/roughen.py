"""Generate a copy of the input tables with synthetic data quality issues for testing.

Only the input guarantees are preserved: required columns stay non-null, unique ids stay unique,
and repeated hierarchy records remain exact duplicates.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from brokerpulse.sources.schemas import INPUT_SCHEMAS

REQUIRED_COLUMNS = {
    "quote_daily": {"loaded_at", "ref_month"},
    "proposal_fact": {"snapshot_key"},
    "broker_hierarchy": {"broker_id"},
    "hierarchy_history": {"broker_id", "ref_month"},
    "staff_users": {"user_id"},
    "alert_publications": {"alert_id", "created_at", "publication_id", "user_id"},
}
TABLES_WITH_UNIQUE_IDS = {"staff_users", "alert_publications"}
EDGE_CASE_NAMES = [
    "",
    " ",
    "  padded left",
    "exactly twenty chars",
    "exactly twenty chars   ",
    "twenty-one characters",
    'comma, "quote" and \\',
    "two\nlines",
    "🚗" * 21,
    "ｚ wide",
    "100% %s",
]


def write_dirty_copy(source: str, target: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    for table_name in INPUT_SCHEMAS:
        original = pq.read_table(f"{source}/{table_name}.parquet")
        rows = _perturb_rows(table_name, original.to_pylist(), rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema),
            target / f"{table_name}.parquet",
        )
    return str(target)


def _perturb_rows(table_name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    if table_name == "alert_rules":
        return [_perturb_rule(rule) for rule in rows]
    if table_name == "code_lists":
        return rows + _extra_codes()
    required = REQUIRED_COLUMNS.get(table_name, {"ref_month"})

    def perturb_row(row: dict, probability: float) -> dict:
        columns = [
            column
            for column in row
            if column not in required and rng.random() < probability
        ]
        return row | {
            column: _pick_edge_case_value(column, row[column], rows, rng)
            for column in columns
        }

    if table_name == "broker_hierarchy":
        rows = list({row["broker_id"]: row for row in rows}.values())
    dirty_rows = [perturb_row(row, 0.08) for row in rows]
    if table_name in TABLES_WITH_UNIQUE_IDS:
        return dirty_rows
    duplicates = rng.choices(dirty_rows, k=len(rows) // 10) + [dirty_rows[-1]] * (
        len(rows) // 20
    )
    if table_name == "broker_hierarchy":
        return dirty_rows + duplicates
    near_duplicates = [
        perturb_row(row, 0.15) for row in rng.choices(dirty_rows, k=len(rows) // 3)
    ]
    if table_name == "proposal_fact":
        edge_case_keys = (20250231, 20250731)
        near_duplicates += [
            row | {"snapshot_key": key} for key in edge_case_keys for row in rows[::97]
        ]
    return dirty_rows + duplicates + near_duplicates


def _pick_edge_case_value(
    column: str, value: object, rows: list[dict], rng: random.Random
) -> object:
    if value is None or rng.random() < 0.5:
        return None
    if column.endswith("_name"):
        return rng.choice(EDGE_CASE_NAMES)
    if column.endswith(("_id", "_key", "_no")) or isinstance(value, str):
        return rng.choice([rows[-1], rng.choice(rows)])[column]
    if isinstance(value, datetime):
        return value + rng.choice(
            [timedelta(seconds=1), timedelta(days=30), timedelta(days=-1)]
        )
    if isinstance(value, date):
        return value + timedelta(days=rng.choice([-15, -14, 1, 14, 400]))
    if isinstance(value, Decimal):
        return rng.choice([Decimal(0), -value, Decimal("100.05")])
    return rng.choice([0, -value, 8])


def _perturb_rule(rule: dict) -> dict:
    variables = [
        {"variable_id": variable_id, "variable_name": None, "check_empty": None}
        for variable_id in (8, 40, 41, 42)
    ]
    null_url_images = [image | {"url": None} for image in rule["images"] or []]
    images = [{"image_id": None, "url": "z"}, *null_url_images]
    return rule | {
        "active": 1 if rule["alert_id"] == 18 else rule["active"],
        "variables": (
            None if rule["alert_id"] == 4 else (rule["variables"] or []) + variables
        ),
        "images": images + (rule["images"] or []),
    }


def _extra_codes() -> list[dict]:
    holidays = [
        date(2025, 6, 2),
        date(2025, 6, 2),
        date(2025, 6, 7),
        date(2025, 6, 24),
        None,
    ]
    return [
        {"code": 9000 + i, "list_name": "holiday", "holiday_date": day}
        for i, day in enumerate(holidays)
    ]
