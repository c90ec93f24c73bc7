"""Load the proposal tables: monthly status, current state, latest documents and sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from brokerpulse.functions.months import snapshot_key, yesterday
from brokerpulse.operators.bounded import collect_bounded
from brokerpulse.plans.estimates.volumes import SKETCH_COLUMNS, proposal_sketches
from brokerpulse.plans.proposals import status
from brokerpulse.plans.proposals.lifecycle import STATE_COLUMNS, apply_snapshot
from brokerpulse.sources.inputs import Tables
from brokerpulse.sources.schemas import INPUT_SCHEMAS, pick_columns
from brokerpulse.sources.scratch import staging
from brokerpulse.sources.tables import StoredTable, TableSpec

# Proposal numbers are sequential, so a snapshot mostly touches the newest buckets and the rest
# are pruned. The modulus caps the partition count regardless of how numbers are assigned.
_PROPOSAL_BUCKET_EXPR = "pmod(proposal_no div 10000000, 1024)"
_DOCUMENT_COLUMNS = pick_columns(
    INPUT_SCHEMAS["proposal_fact"],
    "proposal_no",
    "snapshot_key",
    "document_key",
    "state_key",
    "issued_at",
)
_PROPOSAL_KEY_OPTIONS = {"key": ("proposal_no",), "sorted_by": "proposal_no"}

PROPOSAL_STATUS = TableSpec("proposal_status", status.STATUS_COLUMNS, "snapshot_key")
PROPOSAL_STATE = TableSpec(
    "proposal_state", STATE_COLUMNS, _PROPOSAL_BUCKET_EXPR, **_PROPOSAL_KEY_OPTIONS
)
# Quotes have no proposal number. Partition them by snapshot so later batches don't rewrite them.
PROPOSAL_DOCUMENTS = TableSpec(
    "proposal_documents",
    _DOCUMENT_COLUMNS,
    f"coalesce({_PROPOSAL_BUCKET_EXPR}, snapshot_key)",
    **_PROPOSAL_KEY_OPTIONS,
)
PROPOSAL_SKETCHES = TableSpec("proposal_sketches", SKETCH_COLUMNS, "snapshot_key")

_LAST_SNAPSHOT = "last snapshot applied"


@staging()
def load_status(
    spark: SparkSession, tables: Tables, output: str, as_of: date | None = None
) -> StoredTable:
    """Overwrite motor proposal status for the snapshot of ``as_of`` (default: yesterday)."""
    as_of = as_of or yesterday()
    documents = status.filter_by_system_and_line(
        status.filter_month_end_snapshot(tables["proposal_fact"], as_of)
    )
    table = StoredTable(spark, output, PROPOSAL_STATUS)
    table.replace(
        status.proposal_status(documents, tables["code_lists"]), [snapshot_key(as_of)]
    )
    return table


def upsert_snapshots(spark: SparkSession, tables: Tables, output: str) -> StoredTable:
    """Upsert, in order, each snapshot newer than the last one applied to the state table.

    Only proposals in the snapshot are read and written. The snapshot key is committed atomically
    with its rows, so no snapshot is applied twice.
    """
    state = StoredTable(spark, output, PROPOSAL_STATE)
    pending = tables["proposal_fact"].filter("proposal_no IS NOT NULL")
    if _LAST_SNAPSHOT in state.marks:
        pending = pending.filter(col("snapshot_key") > state.marks[_LAST_SNAPSHOT])
    buckets_by_snapshot = pending.groupBy("snapshot_key").agg(
        collect_set(expr(_PROPOSAL_BUCKET_EXPR))
    )
    for key, buckets in sorted(collect_bounded(buckets_by_snapshot)):
        snapshot = pending.filter(col("snapshot_key") == key)
        existing = state.read(buckets, snapshot.select("proposal_no"))
        state.upsert(apply_snapshot(existing, snapshot), marks={_LAST_SNAPSHOT: key})
        state.compact()
    return state


def replace_documents(
    spark: SparkSession, batch: DataFrame, output: str
) -> StoredTable:
    """Replace all stored documents of each proposal in the batch with its deduplicated rows.

    The upsert does not read or rewrite existing proposals. Documents without a proposal number
    replace only exact duplicates, so existing ones from the same snapshots are merged in.
    """
    documents = StoredTable(spark, output, PROPOSAL_DOCUMENTS)
    incoming = batch.select(*PROPOSAL_DOCUMENTS.columns)
    incoming_null_keys = incoming.filter("proposal_no IS NULL")
    snapshots = documents.partitions_of(incoming_null_keys) if documents.version else []
    existing_null_keys = documents.read(snapshots).filter("proposal_no IS NULL")
    documents.upsert(incoming.unionByName(existing_null_keys).distinct())
    documents.compact()
    return documents


def load_sketches(spark: SparkSession, tables: Tables, output: str) -> StoredTable:
    """Overwrite the distinct-proposal sketches for every snapshot in the input."""
    table = StoredTable(spark, output, PROPOSAL_SKETCHES)
    table.replace(
        proposal_sketches(tables["proposal_fact"], tables["broker_hierarchy"])
    )
    return table
