"""Proposal lifecycle across month-end snapshots, for all source systems and business lines."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from brokerpulse.functions.dates import count_days, parse_date_key
from brokerpulse.functions.numbers import COUNT, MONEY, rounded_quotient, sum_measures
from brokerpulse.operators.joins import union_all
from brokerpulse.plans.network import get_current_brokers
from brokerpulse.plans.proposals.vocabulary import (
    ISSUED,
    NEW,
    OPEN_STATES,
    OTHER,
    PENDING,
    REFUSED,
    REJECTION,
    get_parameter_codes,
    get_state_names,
)
from brokerpulse.sources.schemas import INPUT_SCHEMAS, pick_columns, columns_of_type

# Resolves conflicting statuses for a proposal within one snapshot, highest priority first.
STATUS_PRECEDENCE = (PENDING, REFUSED, ISSUED, OTHER)

# Columns a snapshot overwrites, in the sort order used to deduplicate a proposal's rows within it.
_STATE_FIELDS = ("issued_at", "state_key", "broker_id", "premium")
STATE_COLUMNS = {
    **pick_columns(
        INPUT_SCHEMAS["proposal_fact"],
        "proposal_no",
        "state_key",
        "issued_at",
        "broker_id",
    ),
    "premium": MONEY,
    **columns_of_type("int", "first_snapshot", "last_snapshot", "snapshot_count"),
}


def resolve_snapshot_statuses(documents: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the highest-priority status and maximum broker ID per proposal and snapshot."""
    rejection_codes = get_parameter_codes(codes, REJECTION, "state_key").withColumn(
        "rejects", lit(True)
    )
    status_rank = (
        when(col("status").isin(*OPEN_STATES), STATUS_PRECEDENCE.index(PENDING))
        .when(col("rejects"), STATUS_PRECEDENCE.index(REFUSED))
        .when(col("status") == ISSUED, STATUS_PRECEDENCE.index(ISSUED))
        .otherwise(STATUS_PRECEDENCE.index(OTHER))
    )
    return (
        documents.filter("proposal_no IS NOT NULL")
        .join(get_state_names(codes), "state_key", "left")
        .join(rejection_codes, "state_key", "left")
        .groupBy("proposal_no", "snapshot_key")
        .agg(
            lit(list(STATUS_PRECEDENCE))[F.min(status_rank)].alias("status"),
            F.max("broker_id").alias("broker_id"),
        )
    )


def count_status_transitions(statuses: DataFrame) -> DataFrame:
    """Count proposals per snapshot by their previous and current status."""
    previous_status = lag("status", default=NEW).over(
        Window.partitionBy("proposal_no").orderBy("snapshot_key")
    )
    return (
        statuses.withColumns(
            {"from_status": previous_status, "to_status": col("status")}
        )
        .groupBy("snapshot_key", "from_status", "to_status")
        .agg(count("*").alias("proposals"))
    )


def count_advisor_outcomes(statuses: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Count each advisor's proposals by latest status, aggregating per broker before the join."""
    outcomes = {"issued": ISSUED, "pending": PENDING, "rejected": REFUSED}
    latest = statuses.groupBy("proposal_no").agg(
        max_by("broker_id", "snapshot_key").alias("broker_id"),
        *[
            max_by(col("status") == status, "snapshot_key").alias(name)
            for name, status in outcomes.items()
        ],
    )
    return (
        latest.groupBy("broker_id")
        .agg(
            count("*").alias("proposals"),
            *[count_if(name).alias(name) for name in outcomes],
        )
        .join(get_current_brokers(hierarchy, "advisor_id"), "broker_id", "left")
        .groupBy("advisor_id")
        .agg(*sum_measures(**columns_of_type(COUNT, "proposals", *outcomes)))
        .withColumn("rejected_pct", rounded_quotient("100 * rejected", "proposals", 2))
    )


def compute_pending_age(
    documents: DataFrame, codes: DataFrame, holidays: Collection[date], as_of: date
) -> DataFrame:
    """Compute the age in business days of each snapshot's open proposals."""
    open_states = get_state_names(codes).filter(col("status").isin(*OPEN_STATES))
    snapshot_date = parse_date_key(col("snapshot_key"))
    cutoff_date = when(snapshot_date > as_of, as_of).otherwise(snapshot_date)
    days_pending = count_days(
        "date_add(pending_since, 1)", "cut_off", holidays=holidays
    )
    return (
        documents.filter("proposal_no IS NOT NULL")
        .join(open_states, "state_key", "left_semi")
        .groupBy("snapshot_key", "proposal_no")
        .agg(
            F.min("issued_at").cast("date").alias("pending_since"),
            cutoff_date.alias("cut_off"),
        )
        .withColumn("business_days", days_pending)
        .drop("cut_off")
    )


def apply_snapshot(state: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert the next snapshot into the current proposal state in a single shuffle.

    Each proposal's latest document in the snapshot overwrites the existing values, even with
    nulls. The operation is idempotent.
    """
    updates = snapshot.selectExpr(
        "*", "snapshot_key AS first_snapshot", "snapshot_key AS last_snapshot"
    )
    is_newer = (
        "max(snapshot_key) > max(last_snapshot) FILTER (WHERE snapshot_key IS NULL)"
    )
    snapshot_count = f"ifnull(max(snapshot_count) + if({is_newer}, 1, 0), 1)"
    return (
        union_all(state, updates)
        .groupBy("proposal_no")
        .agg(
            F.max(struct("last_snapshot", *_STATE_FIELDS)).alias("newest"),
            F.min("first_snapshot").alias("first_snapshot"),
            expr(snapshot_count).alias("snapshot_count"),
        )
        .selectExpr("*", "newest.*")
        .selectExpr(*STATE_COLUMNS)
    )
