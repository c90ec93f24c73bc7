"""Status job stages and proposal reports. See ``jobs.queries`` for the persisted status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brokerpulse.defaults import AS_OF
from brokerpulse.plans.proposals import lifecycle, status
from brokerpulse.sources.codes import collect_holiday_dates
from brokerpulse.sources.inputs import read_table, read_tables
from brokerpulse.sources.scratch import materialize


def get_snapshot_proposals(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the distinct motor proposals in the month-end snapshot."""
    return status.filter_proposals(_read_motor_snapshot(spark, input_dir, as_of))


def get_snapshot_rejections(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the distinct motor rejections in the month-end snapshot."""
    return status.filter_rejections(_read_motor_snapshot(spark, input_dir, as_of))


def get_merged_rejections(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the snapshot's merged proposals and rejections, with each row's merge action."""
    return status.merge_rejections(
        materialize(_read_motor_snapshot(spark, input_dir, as_of), "documents")
    )


def get_status_before_merge(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the snapshot's proposals with their reporting status before the rejection merge."""
    return status.normalize_status(get_snapshot_proposals(spark, input_dir, as_of))


def rejection_merge_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows the rejection merge updates, protects and inserts per snapshot, system and line."""
    return status.audit_merge(*_read_documents_and_codes(spark, input_dir))


def get_proposal_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count status transitions between each proposal's successive snapshots."""
    return lifecycle.count_status_transitions(
        lifecycle.resolve_snapshot_statuses(
            *_read_documents_and_codes(spark, input_dir)
        )
    )


def get_pending_proposal_age(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the proposals pending at each month end, with their age in business days."""
    documents, codes = _read_documents_and_codes(spark, input_dir)
    return lifecycle.compute_pending_age(
        documents, codes, collect_holiday_dates(codes), as_of
    )


def get_advisor_proposal_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each advisor's issued, pending and rejected proposal counts and rejection rate."""
    statuses = lifecycle.resolve_snapshot_statuses(
        *_read_documents_and_codes(spark, input_dir)
    )
    return lifecycle.count_advisor_outcomes(
        statuses, read_table(spark, input_dir, "broker_hierarchy")
    )


def _read_documents_and_codes(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return read_tables(spark, input_dir, "proposal_fact", "code_lists")


def _read_motor_snapshot(spark: SparkSession, input_dir: str, as_of: date) -> DataFrame:
    documents, codes = _read_documents_and_codes(spark, input_dir)
    snapshot = status.filter_by_system_and_line(
        status.filter_month_end_snapshot(documents, as_of)
    )
    return status.tag_documents(snapshot, codes)
