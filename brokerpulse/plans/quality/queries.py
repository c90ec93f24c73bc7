"""Data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from brokerpulse.plans.quality import audits
from brokerpulse.sources.inputs import InputFolder, read_tables


def source_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count null, duplicate and unknown keys by month in the attainment mart's four fact tables."""
    return audits.audit_keys(InputFolder(spark, input_dir))


def proposal_unknown_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find unknown snapshot codes, which can cause the status job to drop rows silently."""
    return audits.find_unknown_codes(
        *read_tables(spark, input_dir, "proposal_fact", "code_lists")
    )


def brokers_without_premium(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find current brokers without premium by month, flagging uncertainty from null broker IDs."""
    inputs = read_tables(spark, input_dir, "broker_hierarchy", "premium_monthly")
    return audits.brokers_without_premium(*inputs)
