"""Collect small job control datasets, such as month or snapshot lists, to the driver."""

from pyspark.sql import Column, DataFrame, Row

MAX_CONTROL_ROWS = 50_000


def collect_bounded(df: DataFrame, limit: int = MAX_CONTROL_ROWS) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating if they exceed ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows of {', '.join(df.columns)}")
    return rows


def collect_distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a low-cardinality expression, such as a date or code."""
    return [row[0] for row in collect_bounded(df.select(column).distinct())]
