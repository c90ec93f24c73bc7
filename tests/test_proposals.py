from datetime import date, datetime

import pytest

from brokerpulse.plans.proposals import lifecycle, status
from tests.support import collect_sorted, table

PROPOSAL, DECISION = 1, 3
ISSUED = 10
IN_ANALYSIS = 11
RESTRICTED = 12
REJECTED = 13
NAMELESS = 16
UNKNOWN = 99


@pytest.fixture
def codes(spark):
    code_lists = {
        "parameter": {
            PROPOSAL: "Propuesta ",
            DECISION: "DICTAMEN",
            REJECTED: "rechazada",
        },
        "quote_state": {
            ISSUED: "EMITIDA",
            IN_ANALYSIS: "EM ANALISE",
            RESTRICTED: "Com Restricao ",
            REJECTED: "NAO ACEITA",
            NAMELESS: None,
        },
    }
    rows = [
        {"list_name": list_name, "code": code, "code_name": name}
        for list_name, entries in code_lists.items()
        for code, name in entries.items()
    ]
    return table(spark, "code_lists", rows)


def document(proposal_no, state_key, **overrides):
    return {
        "proposal_no": proposal_no,
        "quote_no": proposal_no,
        "snapshot_key": 20250630,
        "source_system": "core",
        "business_line": "AUT ",
        "document_key": DECISION if state_key == REJECTED else PROPOSAL,
        "state_key": state_key,
        "issued_at": datetime(2025, 6, 2, 9),
    } | overrides


@pytest.fixture
def documents(spark):
    rows = [
        *(document(1, ISSUED), document(1, REJECTED)),
        document(1, REJECTED, issued_at=datetime(2025, 6, 2, 17)),
        *(document(2, ISSUED), document(2, ISSUED)),
        *(document(3, IN_ANALYSIS), document(3, REJECTED)),
        *(document(4, NAMELESS), document(4, REJECTED)),
        document(5, REJECTED),
        *(document(6, ISSUED, quote_no=None), document(6, REJECTED, quote_no=None)),
        *(
            document(7, RESTRICTED),
            document(7, REJECTED, issued_at=datetime(2025, 6, 3)),
        ),
        document(8, UNKNOWN),
    ]
    return table(spark, "proposal_fact", rows)


def test_rejections_are_applied_according_to_merge_condition(documents, codes):
    assert collect_sorted(
        status.proposal_status(documents, codes), "proposal_no", "status"
    ) == [
        (1, "RECUSADA"),
        (2, "EMITIDA"),
        (3, "PENDENTE"),
        (4, None),
        (5, "RECUSADA"),
        (6, "EMITIDA"),
        (6, "RECUSADA"),
        (7, "PENDENTE"),
        (7, "RECUSADA"),
    ]


def test_audit_accounts_for_every_merged_row(documents, codes):
    audit_df = status.audit_merge(documents, codes)
    assert collect_sorted(audit_df) == [(20250630, "CORE", "AUT", 3, 2, 1, 3, 1)]


def test_status_transitions_span_missing_snapshots(spark, codes):
    rows = [
        document(1, REJECTED, snapshot_key=20250131),
        document(1, IN_ANALYSIS, snapshot_key=20250131),
        document(1, ISSUED),
    ]
    statuses_df = lifecycle.resolve_snapshot_statuses(
        table(spark, "proposal_fact", rows), codes
    )
    assert collect_sorted(lifecycle.count_status_transitions(statuses_df)) == [
        (20250131, "NOVA", "PENDENTE", 1),
        (20250630, "PENDENTE", "EMITIDA", 1),
    ]


def test_pending_age_counts_business_days_up_to_cutoff(spark, codes):
    rows = [
        document(1, IN_ANALYSIS),
        document(2, IN_ANALYSIS, issued_at=datetime(2025, 6, 20)),
        document(3, IN_ANALYSIS, issued_at=None),
        document(4, IN_ANALYSIS, snapshot_key=20250631),
    ]
    ages_df = lifecycle.compute_pending_age(
        table(spark, "proposal_fact", rows),
        codes,
        [date(2025, 6, 5)],
        date(2025, 6, 17),
    )
    assert collect_sorted(ages_df, "proposal_no", "business_days") == [
        (1, 10),
        (2, 0),
        (3, None),
        (4, None),
    ]
