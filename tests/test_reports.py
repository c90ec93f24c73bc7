"""Test each report and audit on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from brokerpulse.catalog import named_queries
from tests.support import collect_sorted, write_inputs

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE, JULY = (
    date(2025, month, 1) for month in range(1, 8)
)
LAST_MAY = date(2024, 5, 1)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **inputs):
        return collect_sorted(
            named_queries()[name](spark, write_inputs(tmp_path, **inputs))
        )

    return run_query


def test_channel_rollup_distinguishes_subtotals_from_null_channels(run):
    premiums = rows(
        "ref_month broker_id channel1_id channel2_id premium_total policies_total",
        *(
            (MAY, 1, 7, 8, 30, 1),
            (MAY, 1, 7, None, 10, None),
            (MAY, None, None, None, 0, 2),
        ),
    )
    assert [
        row[1:4] + row[6:]
        for row in run("channel_rollup", premium_monthly=premiums)[:6]
    ] == [
        (0, None, None, 40, 3, 1, None),
        (1, None, None, 0, 2, 0, 0),
        (1, 7, None, 40, 1, 1, 1),
        (2, None, None, 0, 2, 0, None),
        (2, 7, None, 10, 0, 1, 0.25),
        (2, 7, 8, 30, 1, 1, 0.75),
    ]


def test_growth_bridge_reconciles_and_excludes_open_month(run):
    premiums = rows(
        "broker_id ref_month premium_total",
        *(
            (1, MAY, 50),
            (2, LAST_MAY, 20),
            (2, JUNE, 999),
            (3, LAST_MAY, None),
            (3, JANUARY, 5),
        ),
        *((4, LAST_MAY, 9), (4, MAY, 3), (4, MAY, 3), (5, MAY, 7), (None, MAY, 999)),
    )
    brokers = rows("broker_id branch_id", (1, 1), (1, 1), (2, 1), (3, 1), (4, 1))
    assert run("growth_bridge", premium_monthly=premiums, broker_hierarchy=brokers) == [
        (None, 0, 7, 0, 0, 0, 7),
        (1, 29, 50, -20, 5, -3, 61),
    ]


def test_cohort_spans_first_positive_premium_to_latest_month(run):
    premiums = rows(
        "broker_id ref_month premium_total",
        *(
            (1, JANUARY, 10),
            (1, MARCH, 4),
            (2, JANUARY, 5),
            (3, JANUARY, 2),
            (3, JANUARY, -2),
        ),
        *((3, MARCH, 6), (None, APRIL, 1)),
    )
    assert run("broker_cohort_retention", premium_monthly=premiums) == [
        (JANUARY, 0, 2, 2, 15),
        (JANUARY, 1, 2, 0, 0),
        (JANUARY, 2, 2, 1, 4),
        (JANUARY, 3, 2, 0, 0),
        (MARCH, 0, 1, 1, 6),
        (MARCH, 1, 1, 0, 0),
    ]


def test_cross_sell_matches_ids_exactly_and_ranks_ties_equally(run):
    motor = rows(
        "root_id ref_month premium_total",
        ("01", MAY, 8),
        ("1", JUNE, 8),
        ("3", MAY, -1),
    )
    life = rows(
        "root_id ref_month premium", ("01", MAY, 2), ("2", MAY, 3), ("1", LAST_MAY, 9)
    )
    assert run(
        "motor_life_cross_sell", premium_monthly=motor, portfolio_broker=life
    ) == [
        ("01", 8, 2, "both", 1),
        ("1", 8, 0, "motor_only", 1),
        ("2", 0, 3, "life_only", 3),
        ("3", -1, 0, "neither", 4),
    ]


def test_renewal_rate_uses_highest_target_and_rounds_shortfall_up(run):
    targets = rows(
        "territory_id year_month renewal_pct", (7, 202505, 60), (7, 202505, 70)
    )
    renewals = rows(
        "broker_id ref_month expected renewed", (1, MAY, 3, 1), (9, MAY, 0, 2)
    )
    assert run(
        "renewal_rate_vs_target",
        renewal_monthly=renewals,
        broker_hierarchy=rows("broker_id territory_id branch_id", (1, 7, 4), (1, 7, 4)),
        code_lists=[target | {"list_name": "renewal_target"} for target in targets],
    ) == [
        (MAY, None, None, 0, 2, None, None, None),
        (MAY, 7, 4, 3, 1, Decimal("33.33"), 70, 2),
    ]


def test_top_five_gaps_break_ties_by_broker_id(run):
    budgets = rows(
        "broker_id ref_month unit budget",
        *((broker_id, MAY, "automovel ", 100) for broker_id in range(1, 9)),
        *(
            (7, MAY, "Automovel", 50),
            (6, MAY, "Automóvel", 900),
            (1, JULY, "Automovel", 5),
        ),
    )
    premiums = [(1, MAY, "Automovel", 100), (7, MAY, "Automovel", 20)]
    brokers = [*((broker_id, 3) for broker_id in range(1, 8)), (8, None)]
    assert run(
        "largest_gaps_per_branch",
        broker_budget=budgets,
        premium_monthly=rows("broker_id ref_month line premium_total", *premiums),
        broker_hierarchy=rows("broker_id branch_id", *brokers),
    ) == [
        (MAY, 3, 1, 7, 150, 20, 130),
        *((MAY, 3, n, n, 100, 0, 100) for n in range(2, 6)),
    ]


def test_sales_funnel_matches_null_advisors_and_compares_to_prior_year(run):
    quotes = rows(
        "ref_month sector quotes_total quotes_net proposals_total proposals_issued",
        *((MAY, "moto", 4, 3, 2, 1), (LAST_MAY, "Moto ", 8, 8, 1, None)),
    )
    premiums = rows(
        "ref_month sector new_policies new_policy_premium", (MAY, "MOTO", 3, 100)
    )
    assert run(
        "sales_funnel_by_advisor", quote_daily=quotes, premium_monthly=premiums
    ) == [
        (LAST_MAY, None, "MOTO", 8, 8, 1, 0, 0, 0, 12.5, 0, None),
        (
            MAY,
            None,
            "MOTO",
            4,
            3,
            2,
            1,
            3,
            100,
            Decimal("66.67"),
            Decimal("33.33"),
            12.5,
        ),
    ]


def test_non_business_day_quotes_roll_forward_to_next_business_day(run):
    effort_by_date = {
        MAY: 1,
        date(2025, 5, 3): 2,
        date(2025, 6, 3): 4,
        date(2025, 6, 18): 99,
    }
    quotes = rows(
        "advisor_id issue_date effort_total",
        *(("7", *entry) for entry in effort_by_date.items()),
    )
    holidays = rows("code list_name holiday_date", (1, "holiday", MAY))
    actual = run("month_to_date_quotes", quote_daily=quotes, code_lists=holidays)
    assert len(actual) == 21 + 12
    assert [row[1:] for row in (*actual[:2], *actual[21:23], actual[-1])] == [
        (date(2025, 5, 2), 1, 1, None),
        (date(2025, 5, 5), 2, 3, None),
        (date(2025, 6, 2), 1, 0, 1),
        (date(2025, 6, 3), 2, 4, 3),
        (date(2025, 6, 17), 12, 4, 3),
    ]


def test_root_reactivation_counts_quotes_under_any_advisor(run):
    quotes = rows(
        "root_id advisor_id issue_date effort_total",
        *(
            ("1", "7", APRIL, 2),
            ("1", "7", APRIL, -2),
            ("1", None, MAY, 1),
            ("2", "7", APRIL, 0),
        ),
        *(("2", "7", JUNE, 5), ("3", "7", APRIL, None), ("3", "7", JUNE, 0)),
    )
    sent_alerts = [
        (19, 1, 2, 8),
        (19, 2, 2, 9),
        (19, 2, 3, 8),
        (7, 1, 4, 8),
        (19, 3, 7, 8),
    ]
    publications = rows(
        "alert_id user_id created_at",
        *(
            (alert_id, user_id, datetime(2025, 4, day, hour))
            for alert_id, user_id, day, hour in sent_alerts
        ),
    )
    users = rows("user_id tax_id", (1, "7"), (2, "7"), (3, "07"))
    inputs = {
        "quote_daily": quotes,
        "alert_publications": publications,
        "staff_users": users,
    }
    assert run("alert_reactivation", **inputs) == [(APRIL, "7", 2, 1, 2)]


def test_key_audit_counts_duplicates_only_for_complete_keys(run):
    keys = [
        (1, MAY, "a", "x"),
        (1, MAY, "A ", "X"),
        (2, MAY, None, "x"),
        (2, MAY, None, "x"),
    ]
    keys += [(None, MAY, "a", "x")]
    daily_key_columns = "broker_id ref_month line sector issue_date"
    assert run(
        "source_key_audit",
        premium_monthly=rows("broker_id ref_month line sector", *keys),
        broker_budget=rows("broker_id ref_month unit sector", *keys[:3]),
        quote_daily=rows(
            daily_key_columns, (*keys[0], MAY), (*keys[0], APRIL), (*keys[0], None)
        ),
        broker_hierarchy=rows("broker_id", (1,), (1,)),
    ) == [
        ("broker_budget", MAY, 3, 1, 1, 1),
        ("premium_monthly", MAY, 5, 3, 1, 2),
        ("quote_daily", MAY, 3, 1, 0, 0),
    ]


def test_code_lookup_is_scoped_to_its_own_list(run):
    documents = rows(
        "snapshot_key document_key state_key supplement_key",
        *((20250531, 1, 1, None), (20250531, 1, 1, 3), (20250531, 1, 2, 3)),
    )
    codes = rows(
        "list_name code", ("parameter", 1), ("quote_state", 2), ("supplement", 3)
    )
    assert run("proposal_unknown_codes", proposal_fact=documents, code_lists=codes) == [
        (20250531, "state_key", 1, 2),
        (20250531, "supplement_key", None, 1),
    ]


def test_null_broker_id_marks_brokers_without_premium_as_uncertain(run):
    premiums = rows("broker_id ref_month", (1, APRIL), (None, MAY))
    brokers = rows("broker_id advisor_id", (1, "7"), (2, None), (2, None))
    assert run(
        "brokers_without_premium", premium_monthly=premiums, broker_hierarchy=brokers
    ) == [
        (APRIL, 2, None, True),
        (MAY, 1, "7", False),
        (MAY, 2, None, False),
    ]
