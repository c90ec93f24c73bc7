"""Tables updated incrementally from the daily quote stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    date_sub,
    datediff,
    flatten,
    lit,
    size,
    sort_array,
    xxhash64,
)

from brokerpulse.functions.dates import timestamp_ntz_literal, month_of
from brokerpulse.functions.months import month_start
from brokerpulse.functions.numbers import COUNT, sums, sum_measures
from brokerpulse.operators.joins import join_null_safe, join_lookup, union_all
from brokerpulse.operators.key_filters import build_bloom_filter
from brokerpulse.operators.timelines import number_runs
from brokerpulse.plans.alerts.activity import eligible_brokers
from brokerpulse.plans.network import LATE_AFTER_DAYS, folded
from brokerpulse.sources.inputs import InputFolder
from brokerpulse.sources.schemas import (
    INPUT_SCHEMAS,
    QUOTE,
    pick_columns,
    columns_of_type,
)
from brokerpulse.sources.scratch import materialize
from brokerpulse.sources.tables import CommitMarkers, StoredTable, TableSpec
from brokerpulse.streaming.feed import Feed, make_upsert_loader, read_matching_rows

# A quoting session ends when the gap to the next quote exceeds this many days.
SESSION_GAP_DAYS = 14

_SOURCE_TABLE = "quote_daily"
_FEED_COLUMNS = INPUT_SCHEMAS[_SOURCE_TABLE]
_LOAD_MONTH = "trunc(loaded_at, 'month')"
_ROW_HASH = "row_hash"
_TOTAL_KEY = pick_columns(_FEED_COLUMNS, "ref_month", "broker_id", "line", "sector")
_TOTAL_MEASURES = {"row_count": COUNT, **QUOTE}
_ROOT_KEY = {
    "issue_month": "date",
    **columns_of_type("string", "root_id", "advisor_id"),
}
_WEEK_MEASURES = columns_of_type(
    COUNT, "on_time_rows", "on_time_effort", "late_rows", "late_effort"
)

QUOTE_TOTALS = TableSpec(
    "quote_totals",
    {**_TOTAL_KEY, **_TOTAL_MEASURES},
    "ref_month",
    key=tuple(_TOTAL_KEY),
)
WATCH_LIST = TableSpec(
    "watch_list",
    {**_ROOT_KEY, "row_count": COUNT, "last_issue_date": "date"},
    "issue_month",
    key=tuple(_ROOT_KEY),
)
ROOT_EFFORT = TableSpec(
    "root_effort",
    {**WATCH_LIST.columns, "effort_total": COUNT},
    "issue_month",
    key=WATCH_LIST.key,
)
DISTINCT_QUOTES = TableSpec(
    "distinct_quotes", _FEED_COLUMNS, _LOAD_MONTH, rebalanced=False
)
LATE_QUOTES = TableSpec("late_quotes", _FEED_COLUMNS, "year(loaded_at)")
WEEKLY_QUOTES = TableSpec(
    "weekly_quotes",
    {"week_start": "date", "advisor_id": "string", **_WEEK_MEASURES},
    "trunc(week_start, 'quarter')",
    key=("week_start", "advisor_id"),
)
QUOTING_SESSIONS = TableSpec(
    "quoting_spells",
    {
        "broker_id": "bigint",
        **columns_of_type("date", "first_date", "last_date"),
        **columns_of_type(COUNT, "quote_days", "effort_total"),
        "dates": "array<date>",
    },
    "trunc(last_date, 'month')",
    key=("broker_id", "last_date"),
)


def monthly_totals(inputs: InputFolder) -> Feed:
    """Build a feed of row counts and quote measures per month, broker, line and sector."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*_TOTAL_KEY).agg(*sums(_TOTAL_MEASURES))

    measures_df = folded(inputs.stream(_SOURCE_TABLE)).selectExpr(
        *_TOTAL_KEY, "1 AS row_count", *QUOTE
    )
    return Feed(measures_df, [(QUOTE_TOTALS, make_upsert_loader(aggregate))])


def watch_list(inputs: InputFolder) -> Feed:
    """Build a feed of eligible brokers' roots whose monthly quote effort sums to zero.

    Totals for all roots are also stored, because a reversal can put a root back on the list.
    """

    def aggregate(df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy(*_ROOT_KEY, *extra_keys).agg(
            *sums(columns_of_type(COUNT, "row_count", "effort_total")),
            F.max("last_issue_date").alias("last_issue_date"),
        )

    def upsert_root_effort(
        table: StoredTable, batch_df: DataFrame, markers: CommitMarkers
    ) -> None:
        eligible_df = eligible_brokers(
            inputs["broker_hierarchy"], inputs["staff_users"]
        )
        totals_df = aggregate(batch_df, "broker_id").join(
            eligible_df, "broker_id", "left_semi"
        )
        make_upsert_loader(aggregate)(table, totals_df.drop("broker_id"), markers)

    def update_watch_list(
        table: StoredTable, batch_df: DataFrame, markers: CommitMarkers
    ) -> None:
        roots_df = read_matching_rows(table.sibling(ROOT_EFFORT), batch_df)
        table.upsert(
            roots_df.filter("effort_total = 0"),
            read_matching_rows(table, batch_df),
            markers,
        )

    quotes_df = inputs.stream(_SOURCE_TABLE).filter("issue_date IS NOT NULL")
    effort_df = quotes_df.select(
        *("broker_id", "root_id", "advisor_id", "effort_total"),
        month_of("issue_date").alias("issue_month"),
        col("issue_date").alias("last_issue_date"),
        lit(1).alias("row_count"),
    )
    return Feed(
        effort_df, [(ROOT_EFFORT, upsert_root_effort), (WATCH_LIST, update_watch_list)]
    )


def distinct_quotes(inputs: InputFolder) -> Feed:
    """Build a feed that deduplicates quote rows.

    Duplicates share a load time, so a batch is compared only with stored rows in its time range.
    They also share a hash, so rows with a unique hash are written without a shuffle. The rest are
    compared on all columns, so a hash collision never drops a row.
    """

    def with_row_hash(df: DataFrame) -> DataFrame:
        return df.withColumn(_ROW_HASH, xxhash64(*_FEED_COLUMNS))

    def read_stored_in_range(table: StoredTable, batch_df: DataFrame) -> DataFrame:
        if table.version:
            min_ts, max_ts = batch_df.agg(
                F.min("loaded_at"), F.max("loaded_at")
            ).first()
            if min_ts is not None:
                in_range = col("loaded_at").between(
                    timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
                )
                return table.read(table.partitions_from(month_start(min_ts))).filter(
                    in_range
                )
        return table.read([])

    def append_new_rows(
        table: StoredTable, batch_df: DataFrame, markers: CommitMarkers
    ) -> None:
        stored_df = with_row_hash(read_stored_in_range(table, batch_df))
        hash_counts_df = union_all(batch_df, stored_df).groupBy(_ROW_HASH).count()
        duplicate_hashes_df = materialize(
            hash_counts_df.filter("count > 1").select(_ROW_HASH), "hashes"
        )
        maybe_duplicate = build_bloom_filter(duplicate_hashes_df, _ROW_HASH)
        # Materialize first: Spark takes exponential time to plan a join over a filter on all columns.
        stored_candidates_df = materialize(stored_df.filter(maybe_duplicate), "seen")
        batch_candidates_df = batch_df.filter(maybe_duplicate).distinct()
        new_df = join_null_safe(
            batch_candidates_df, stored_candidates_df, batch_df.columns, "left_anti"
        )
        table.append(union_all(batch_df.filter(~maybe_duplicate), new_df), markers)

    return Feed(
        with_row_hash(inputs.stream(_SOURCE_TABLE)),
        [(DISTINCT_QUOTES, append_new_rows)],
    )


def weekly_totals(inputs: InputFolder) -> Feed:
    """Build a feed of quote totals per advisor and issue week.

    Late-arriving rows are counted separately and also written to a side table.
    """

    def append_late_rows(
        table: StoredTable, batch_df: DataFrame, markers: CommitMarkers
    ) -> None:
        table.append(batch_df.filter("late"), markers)

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("week_start", "advisor_id").agg(
            *sum_measures(**_WEEK_MEASURES)
        )

    def upsert_weekly_totals(
        table: StoredTable, batch_df: DataFrame, markers: CommitMarkers
    ) -> None:
        measures_df = batch_df.selectExpr(
            "trunc(issue_date, 'week') AS week_start",
            "advisor_id",
            "if(late, 0, 1) AS on_time_rows",
            "if(late, 0, effort_total) AS on_time_effort",
            "if(late, 1, 0) AS late_rows",
            "if(late, effort_total, 0) AS late_effort",
        )
        make_upsert_loader(aggregate)(table, measures_df, markers)

    is_late = datediff("loaded_at", "issue_date") > LATE_AFTER_DAYS
    quotes_df = (
        inputs.stream(_SOURCE_TABLE)
        .filter("issue_date IS NOT NULL")
        .withColumn("late", is_late)
    )
    return Feed(
        quotes_df,
        [(LATE_QUOTES, append_late_rows), (WEEKLY_QUOTES, upsert_weekly_totals)],
    )


def quoting_spells(inputs: InputFolder) -> Feed:
    """Build a feed of quoting sessions per broker. A late row may extend a session or merge two.

    Each session stores its distinct dates so that no day is counted twice. A batch recomputes
    sessions only for its own brokers, and only those that the broker's new dates could affect.
    """

    def to_daily_sessions(batch_df: DataFrame) -> DataFrame:
        daily_df = batch_df.groupBy("broker_id", "issue_date").agg(
            *sum_measures(effort_total=COUNT)
        )
        return daily_df.selectExpr(
            "broker_id",
            "issue_date AS first_date",
            "issue_date AS last_date",
            "effort_total",
            "array(issue_date) AS dates",
        )

    def upsert_sessions(
        table: StoredTable, batch_df: DataFrame, markers: CommitMarkers
    ) -> None:
        (cutoff_date,) = batch_df.agg(
            date_sub(F.min("issue_date"), SESSION_GAP_DAYS)
        ).first()
        partitions = (
            table.partitions_from(month_start(cutoff_date)) if cutoff_date else []
        )
        min_dates_df = batch_df.groupBy("broker_id").agg(
            F.min("issue_date").alias("earliest")
        )
        stored_df = join_lookup(
            table.read(partitions, batch_df.select("broker_id")),
            min_dates_df,
            ["broker_id"],
        )
        affected_df = stored_df.filter(
            datediff("earliest", "last_date") <= SESSION_GAP_DAYS
        )
        sessions_df = affected_df.drop("quote_days", "earliest").unionByName(
            to_daily_sessions(batch_df)
        )
        table.upsert(_merge_sessions(sessions_df), affected_df, markers)

    quotes_df = inputs.stream(_SOURCE_TABLE).select(
        "broker_id", "issue_date", "effort_total"
    )
    activity_df = quotes_df.filter(
        "broker_id IS NOT NULL AND issue_date IS NOT NULL AND effort_total > 0"
    )
    return Feed(activity_df, [(QUOTING_SESSIONS, upsert_sessions)])


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("broker_id").orderBy("first_date", "last_date")
    prev_max_date = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    dates = array_distinct(flatten(collect_list("dates")))
    return (
        number_runs(
            sessions_df,
            window,
            datediff("first_date", prev_max_date) <= SESSION_GAP_DAYS,
        )
        .groupBy("broker_id", "run_no")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            size(dates).alias("quote_days"),
            *sum_measures(effort_total=COUNT),
            sort_array(dates).alias("dates"),
        )
    )
