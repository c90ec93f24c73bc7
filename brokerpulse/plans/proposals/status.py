"""Derive each proposal's status by merging in the rejections from the same snapshot."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from brokerpulse.functions.months import snapshot_key
from brokerpulse.functions.text import normalize_label
from brokerpulse.operators.joins import all_not_null_sql
from brokerpulse.operators.updates import count_merge_actions, merge_upsert
from brokerpulse.plans.proposals.vocabulary import (
    OPEN_STATES,
    PENDING,
    PROPOSAL_DOCUMENT,
    REFUSED,
    REJECTION,
    get_parameter_codes,
    get_state_names,
)
from brokerpulse.sources.codes import entries
from brokerpulse.sources.schemas import columns_of_type
from brokerpulse.sources.scratch import materialize

# The source system and business line that the status job covers.
CORE_SYSTEM = "CORE"
MOTOR_BUSINESS = "AUT"

SCOPE_KEY = ("snapshot_key", "source_system", "business_line")
MATCH_KEY = (*SCOPE_KEY, "proposal_no", "quote_no", "proposal_date")
STATUS_COLUMNS = {
    "snapshot_key": "int",
    "source_system": "string",
    **columns_of_type("bigint", "proposal_no", "quote_no"),
    "proposal_date": "date",
    **columns_of_type("string", "status", "supplement_type", "supplement_name"),
}
DOCUMENT_COLUMNS = {
    **STATUS_COLUMNS,
    "business_line": "string",
    "issued_at": "timestamp_ntz",
}


def proposal_status(documents: DataFrame, codes: DataFrame) -> DataFrame:
    """Return all proposals and unmatched rejections with their reporting status."""
    return resolve_final_status(
        materialize(tag_documents(documents, codes), "documents")
    )


def resolve_final_status(tagged: DataFrame) -> DataFrame:
    return normalize_status(merge_rejections(tagged)).select(*STATUS_COLUMNS)


def filter_month_end_snapshot(documents: DataFrame, as_of: date) -> DataFrame:
    return documents.filter(col("snapshot_key") == snapshot_key(as_of))


def filter_by_system_and_line(
    documents: DataFrame, system: str = CORE_SYSTEM, line: str = MOTOR_BUSINESS
) -> DataFrame:
    return documents.filter(
        (normalize_label("source_system") == system)
        & (normalize_label("business_line") == line)
    )


def tag_documents(documents: DataFrame, codes: DataFrame) -> DataFrame:
    """Extract distinct proposals and rejections in a single scan, flagged by ``is_proposal``.

    A proposal's ``status`` is its state name. A rejection is a document of any type whose state is
    a rejection code in the parameter list, so one document can produce both kinds of row.
    """

    def build_flag_lookup(code_name: str, key_col: str, flag_col: str) -> DataFrame:
        return get_parameter_codes(codes, code_name, key_col).withColumn(
            flag_col, lit(True)
        )

    flagged = (
        documents.join(
            build_flag_lookup(PROPOSAL_DOCUMENT, "document_key", "proposes"),
            "document_key",
            "left",
        )
        .join(build_flag_lookup(REJECTION, "state_key", "rejects"), "state_key", "left")
        .selectExpr("*", "explode(array(proposes, NOT rejects)) AS is_proposal")
        .filter("is_proposal IS NOT NULL")
    )
    status = when(col("is_proposal"), col("status")).otherwise(REJECTION)
    decoded = _decode_documents(flagged, codes).withColumn("status", status)
    return decoded.select(*DOCUMENT_COLUMNS, "is_proposal").distinct()


def filter_proposals(tagged: DataFrame) -> DataFrame:
    return tagged.filter("is_proposal").drop("is_proposal")


def filter_rejections(tagged: DataFrame) -> DataFrame:
    return tagged.filter("NOT is_proposal").drop("is_proposal")


def merge_rejections(tagged: DataFrame) -> DataFrame:
    """Upsert rejections into same-day proposals, leaving open or null statuses unchanged.

    ``tagged`` is scanned several times, so it should be materialized first.
    """
    proposals = filter_proposals(tagged)
    rejections = filter_rejections(tagged)
    return merge_upsert(
        proposals, rejections, MATCH_KEY, ["status"], guard=_is_decided()
    )


def normalize_status(df: DataFrame) -> DataFrame:
    status_mapping = {**dict.fromkeys(OPEN_STATES, PENDING), REJECTION: REFUSED}
    return df.replace(status_mapping, subset=["status"])


def audit_merge(documents: DataFrame, codes: DataFrame) -> DataFrame:
    """Count merge actions per snapshot, source system and business line.

    ``conflicts`` counts updated proposals that match multiple rejections, which would cause a
    strict SQL MERGE to fail.
    """
    tagged = tag_documents(documents.filter(all_not_null_sql(SCOPE_KEY)), codes)
    return count_merge_actions(
        tagged, col("is_proposal"), MATCH_KEY, _is_decided(), by=SCOPE_KEY
    )


def _is_decided() -> Column:
    return ~col("status").isin(*OPEN_STATES)


def _decode_documents(documents: DataFrame, codes: DataFrame) -> DataFrame:
    """Look up state and supplement names, dropping documents with an unknown state code."""
    supplement_name = col("code_name").alias("supplement_name")
    supplements = entries(
        codes, "supplement", "supplement_key", "supplement_type", supplement_name
    )
    return (
        documents.join(get_state_names(codes), "state_key")
        .join(supplements, "supplement_key", "left")
        .withColumns(
            {
                "source_system": normalize_label("source_system"),
                "business_line": normalize_label("business_line"),
                "proposal_date": col("issued_at").cast("date"),
            }
        )
    )
