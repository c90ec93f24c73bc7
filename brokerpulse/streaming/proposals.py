"""Tables updated incrementally from the stream of quote, proposal and decision documents."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trunc, when

from brokerpulse.functions.months import month_end
from brokerpulse.operators.joins import join_null_safe
from brokerpulse.operators.timelines import with_next_event_time
from brokerpulse.plans.proposals import status
from brokerpulse.plans.proposals.vocabulary import (
    PROPOSAL_DOCUMENT,
    QUOTE_DOCUMENT,
    get_parameter_codes,
)
from brokerpulse.sources.inputs import InputFolder
from brokerpulse.sources.schemas import columns_of_type
from brokerpulse.sources.tables import CommitMarkers, StoredTable, TableSpec
from brokerpulse.streaming.feed import Feed, BatchLoader

# A quote converts if a proposal follows it within this window.
CONVERSION_WINDOW = timedelta(days=30)

STATUS_DOCUMENTS = TableSpec(
    "status_documents",
    {**status.DOCUMENT_COLUMNS, "is_proposal": "boolean"},
    "snapshot_key",
    sorted_by="quote_no",
)
LIVE_STATUS = TableSpec(
    "live_proposal_status",
    status.STATUS_COLUMNS,
    "snapshot_key",
    key=("snapshot_key", "proposal_no", "quote_no"),
)
QUOTE_EVENTS = TableSpec(
    "quote_events",
    {"quote_no": "bigint", "issued_at": "timestamp_ntz", "is_proposal": "boolean"},
    "trunc(issued_at, 'month')",
    sorted_by="quote_no",
)
QUOTE_CONVERSIONS = TableSpec(
    "quote_conversions",
    {
        "quote_no": "bigint",
        **columns_of_type("timestamp_ntz", "quoted_at", "proposed_at"),
        "converted": "boolean",
    },
    "trunc(quoted_at, 'month')",
    key=("quote_no", "quoted_at"),
)


def live_status(inputs: InputFolder) -> Feed:
    """Build a feed of motor proposal status per snapshot, independent of document arrival order.

    Deduplicated documents are stored in a separate table so that a rejection can still be matched
    to a proposal that arrives later.
    """
    documents_df = inputs.stream("proposal_fact")
    codes_df = inputs["code_lists"]

    def upsert_status(
        table: StoredTable, batch_df: DataFrame, markers: CommitMarkers
    ) -> None:
        partitions = table.partitions_of(batch_df)
        keys_df = batch_df.select(*LIVE_STATUS.key)
        stored_df = table.sibling(STATUS_DOCUMENTS).read(partitions, keys_df).persist()
        try:
            table.upsert(status.resolve_final_status(stored_df), marks=markers)
        finally:
            stored_df.unpersist()

    append_documents = _make_dedup_append_loader(
        lambda batch_df: status.tag_documents(batch_df, codes_df)
    )
    loaders = [(STATUS_DOCUMENTS, append_documents), (LIVE_STATUS, upsert_status)]
    return Feed(status.filter_by_system_and_line(documents_df), loaders)


def quote_conversions(inputs: InputFolder) -> Feed:
    """Build a feed matching each quote, by quote number, to its next proposal within the window."""
    documents_df = inputs.stream("proposal_fact")
    codes_df = inputs["code_lists"]

    def select_events(document_type: str) -> DataFrame:
        return (
            documents_df.filter("quote_no IS NOT NULL AND issued_at IS NOT NULL")
            .join(
                get_parameter_codes(codes_df, document_type, "document_key"),
                "document_key",
            )
            .select("quote_no", "issued_at")
        )

    def upsert_conversions(
        table: StoredTable, batch_df: DataFrame, markers: CommitMarkers
    ) -> None:
        # A new proposal can convert earlier quotes, and recomputing those needs their full windows.
        events_table = table.sibling(QUOTE_EVENTS)
        months = events_table.partitions_from(date.min)
        batch_months = events_table.partitions_of(batch_df)
        quote_months = [
            old
            for old in months
            if any(_window_overlaps_month(old, new) for new in batch_months)
        ]
        event_months = [
            new
            for new in months
            if any(_window_overlaps_month(old, new) for old in quote_months)
        ]
        events_df = events_table.read(event_months, batch_df.select("quote_no"))
        updates_df = _compute_conversions(events_df).filter(
            trunc("quoted_at", "month").isin(quote_months)
        )
        table.upsert(updates_df, marks=markers)

    stream_df = _union_with_proposal_flag(
        select_events(PROPOSAL_DOCUMENT), others=select_events(QUOTE_DOCUMENT)
    )
    append_events = _make_dedup_append_loader(lambda batch_df: batch_df.distinct())
    return Feed(
        stream_df,
        [(QUOTE_EVENTS, append_events), (QUOTE_CONVERSIONS, upsert_conversions)],
    )


def _compute_conversions(events_df: DataFrame) -> DataFrame:
    in_window = col("next_proposal") <= col("issued_at") + lit(CONVERSION_WINDOW)
    return (
        with_next_event_time(
            events_df, ["quote_no"], "issued_at", col("is_proposal"), "next_proposal"
        )
        .filter("NOT is_proposal")
        .withColumn("proposed_at", when(in_window, col("next_proposal")))
        .selectExpr(
            "*", "issued_at AS quoted_at", "proposed_at IS NOT NULL AS converted"
        )
    )


def _window_overlaps_month(quote_month: date, event_month: date) -> bool:
    """Check if the conversion window of a quote in ``quote_month`` can overlap ``event_month``."""
    return (
        quote_month <= event_month
        and event_month - month_end(quote_month) <= CONVERSION_WINDOW
    )


def _union_with_proposal_flag(proposals: DataFrame, others: DataFrame) -> DataFrame:
    return proposals.selectExpr("*", "true AS is_proposal").unionByName(
        others.selectExpr("*", "false AS is_proposal")
    )


def _make_dedup_append_loader(
    deduplicate: Callable[[DataFrame], DataFrame],
) -> BatchLoader:
    def load(table: StoredTable, batch_df: DataFrame, markers: CommitMarkers) -> None:
        stored_df = table.read(
            table.partitions_of(batch_df), batch_df.select("quote_no")
        )
        new_df = join_null_safe(
            deduplicate(batch_df), stored_df, stored_df.columns, "left_anti"
        )
        table.append(new_df, markers)

    return load
