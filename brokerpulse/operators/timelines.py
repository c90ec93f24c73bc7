"""As-of joins, next-event lookups and run numbering over per-key time series.

``join_as_of`` and ``number_runs`` sort each key's rows in one task. Pre-aggregate their input to a
calendar grain so that the row count per key is bounded regardless of data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    hour,
    isnull,
    last,
    struct,
    unix_date,
    when,
)

from brokerpulse.operators.joins import all_not_null_sql, join_lookup, union_all


def join_as_of(
    df: DataFrame, history_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add the columns of the key's latest history row at or before each row's ``time_col``.

    ``history_df`` must have one row per key and time. Rows with no match, or with a null key or
    time, get nulls. The two sides are unioned and forward-filled, which avoids joining each row to
    all earlier history.
    """
    value_cols = [name for name in history_df.columns if name not in (*keys, time_col)]
    changes_df = history_df.filter(all_not_null_sql([*keys, time_col])).select(
        *keys, time_col, struct(*value_cols).alias("_change")
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(asc_nulls_first(time_col), isnull("_change"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all(df, changes_df)
        .withColumn("_state", last("_change", ignorenulls=True).over(running_window))
        .filter("_change IS NULL")
        .select(*df.columns, "_state.*")
    )


def with_next_event_time(
    df: DataFrame, keys: Sequence[str], time_col: str, is_event: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the time of the key's first event at or after each row's timestamp.

    At timestamp grain the row count per key is unbounded, so the search has two steps: within the
    row's hour, then among the first events of the key's later hours. Keys and times must be non-null.
    """
    epoch_hour = unix_date(col(time_col).cast("date")) * 24 + hour(time_col)
    marked_df = df.withColumns(
        {"_hour": epoch_hour, "_event": when(is_event, col(time_col))}
    )
    later_hours_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_events_df = (
        marked_df.groupBy(*keys, "_hour")
        .agg(F.min("_event").alias("_first"))
        .select(
            *keys, "_hour", F.min("_first").over(later_hours_window).alias("_later")
        )
    )
    rest_of_hour_window = Window.partitionBy(*keys, "_hour").orderBy(desc(time_col))
    next_event = coalesce(F.min("_event").over(rest_of_hour_window), "_later")
    return join_lookup(marked_df, later_events_df, [*keys, "_hour"]).select(
        *df.columns, next_event.alias(output_col)
    )


def number_runs(df: DataFrame, window: WindowSpec, continues_run: Column) -> DataFrame:
    """Add ``run_no``, which increments at each row where ``continues_run`` is false or null."""
    run_start_flag = when(continues_run, 0).otherwise(1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("_starts", run_start_flag)
        .withColumn("run_no", F.sum("_starts").over(running_window))
        .drop("_starts")
    )
