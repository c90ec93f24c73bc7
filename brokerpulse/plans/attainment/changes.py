"""Diff two snapshots of the attainment mart, with one row per changed measure."""

from pyspark.sql import DataFrame

from brokerpulse.plans.attainment.grid import ATTRIBUTES, MONTH_KEY
from brokerpulse.plans.attainment.mart import MART_COLUMNS
from brokerpulse.sources.schemas import pick_columns, columns_of_type

# Wide enough for every count, amount and pace in the mart.
MEASURE_TYPE = "decimal(24,4)"

ROW_KEY = pick_columns(MART_COLUMNS, *MONTH_KEY, *ATTRIBUTES)
# The uplift is excluded because it is the difference between two published measures.
MEASURE_COLUMNS = [
    name for name in MART_COLUMNS if name not in (*ROW_KEY, "as_of", "quotes_uplift")
]
CHANGE_COLUMNS = {
    **ROW_KEY,
    **columns_of_type("string", "measure", "change_type"),
    **columns_of_type(MEASURE_TYPE, "old_value", "new_value"),
}


def diff_measures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each changed measure, labeled as an ``update``, ``insert`` or ``delete`` of its row.

    Rows are matched on month, key and all attributes using null-safe equality. A null measure
    differs from any number, and all measures of a missing row are treated as null.
    """
    joined = _pack_for_diff(before, "old").join(
        _pack_for_diff(after, "new"), ["key_hash", "key"], "full"
    )
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, struct('{name}' AS measure,"
        f" cast(old.{name} AS {MEASURE_TYPE}) AS old_value, cast(new.{name} AS {MEASURE_TYPE}) AS new_value))"
        for name in MEASURE_COLUMNS
    )
    change_type = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        joined.selectExpr(
            "key", f"{change_type} AS change_type", f"array({diff_exprs}) AS figures"
        )
        # Drop unchanged measures before exploding, to avoid copying the key for each of them.
        .selectExpr(
            "key.*", "change_type", "inline(array_compact(figures))"
        ).selectExpr(*CHANGE_COLUMNS)
    )


def _pack_for_diff(mart: DataFrame, alias: str) -> DataFrame:
    """Pack the key and measures into structs.

    The leading key hash lets the join sort by one number instead of 22 columns.
    """
    key_columns = ", ".join(ROW_KEY)
    measures_struct = f"struct({', '.join(MEASURE_COLUMNS)}) AS {alias}"
    return mart.selectExpr(
        f"xxhash64({key_columns}) AS key_hash",
        f"struct({key_columns}) AS key",
        measures_struct,
    )
