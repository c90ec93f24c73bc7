"""Tests for the alert job on a small broker network. All names and phone numbers are synthetic."""

from datetime import date, datetime

import pytest

from brokerpulse.jobs.alerts import AlertPublisher
from brokerpulse.plans.alerts import queries
from brokerpulse.sources.inputs import InputFolder
from tests.support import collect_sorted, stopping_at, write_inputs

WEDNESDAY = datetime(2000, 6, 21, 8)
HEADER = "Destacamos 5 corretores: \n\\\\n"
QUOTES = {
    1: {(4, 3): 9, (5, 2): 4, (5, 3): 2, (5, 4): 7, (6, 1): 0},
    2: {(6, 1): 0, (6, 2): 3},
    3: {(5, 2): 8},
    4: {},
}


def network(folder, deadlines=(630, 540)):
    """Write inputs for one advisor's roots: inactive, active, absent this month, never quoted."""

    def make_broker(broker_id):
        attributes = {
            "root_id": f"R{broker_id}",
            "broker_name": f"CORRETORA EXEMPLO {broker_id} LTDA",
        }
        return {"broker_id": broker_id, "advisor_id": "007", **attributes}

    daily_deadline, weekly_deadline = deadlines
    rule = {
        "alert_id": 19,
        "active": 1,
        "schedules": [
            {"period_type": 1, "deadline_minute": daily_deadline},
            {"weekday": 4, "deadline_minute": weekly_deadline},
        ],
        "variables": [
            {"variable_id": variable_id}
            for variable_id in (8, 28, 39, 40, 41, 42, 99, 8)
        ],
        "images": [
            {"image_id": 2, "url": "new.png"},
            {"image_id": 1, "url": "old.png"},
        ],
    }
    return write_inputs(
        folder,
        broker_hierarchy=[
            make_broker(broker_id) | {"rating": "ab "} for broker_id in QUOTES
        ],
        quote_daily=[
            make_broker(broker_id)
            | {"ref_month": date(2000, month, 1), "issue_date": date(2000, month, day)}
            | {"effort_total": effort}
            for broker_id, effort_by_day in QUOTES.items()
            for (month, day), effort in effort_by_day.items()
        ],
        staff_users=[
            {
                "user_id": 1,
                "user_name": "Ana Exemplo",
                "tax_id": "007",
                "phone": "0",
                "active": 1,
            },
            {"user_id": 2, "user_name": "Bia", "tax_id": "7", "phone": "", "active": 1},
            {"user_id": 3, "tax_id": "007", "phone": "0", "active": 0},
            {"user_id": 4, "tax_id": "007", "active": 1},
        ],
        alert_rules=[rule],
        code_lists=[
            {"code": 1, "list_name": "holiday", "holiday_date": date(2000, 6, 22)}
        ],
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return network(tmp_path_factory.mktemp("alerts"))


def make_publisher(spark, folder, output):
    return AlertPublisher(spark, InputFolder(spark, folder), output)


def get_user_variables(published_df, user_id):
    return dict(
        collect_sorted(
            published_df.filter(f"user_id = {user_id}"), "variable_id", "variable_value"
        )
    )


def test_inactive_root_summary_uses_comparable_periods(spark, folder):
    summary_df = queries.inactive_root_summary(spark, folder, date(2000, 6, 19))
    metrics = collect_sorted(
        summary_df, "root_id", "daily_avg", "peak_month", "peak_quotes", "prev_quotes"
    )
    assert metrics == [("R1", 7, date(2000, 5, 1), 13, 13)]


def test_each_reachable_user_gets_only_their_own_digest(spark, folder, output):
    published_df = make_publisher(spark, folder, output).publish(WEDNESDAY)
    digest_line = "CORRETORA EXEMPLO... | Pico de Cotações: mai - 13 | Qtd de Cotações mês anterior: mai - 13"
    shared_variables = {8: "06/2000", 28: "new.png", 99: ""}
    user_variables = {
        39: "ANA",
        40: f"{HEADER}{digest_line}\\\\n",
        41: "2",
        42: "50.00%",
    }
    assert get_user_variables(published_df, 1) == shared_variables | user_variables
    assert get_user_variables(published_df, 2) == shared_variables | {
        39: "BIA",
        40: "",
        41: "0",
        42: "0.00%",
    }
    assert collect_sorted(published_df, "due_at") == [(datetime(2000, 6, 21, 9),)] * 14


def test_include_absent_lists_roots_without_current_month_rows(spark, folder, output):
    published_df = make_publisher(spark, folder, output).publish(
        WEDNESDAY, include_absent=True
    )
    lines = get_user_variables(published_df, 1)[40].removeprefix(HEADER).split("\n")
    assert [line.rpartition(" - ")[2] for line in lines] == ["8\\\\n", "13\\\\n"]


@pytest.mark.parametrize("day", [22, 24], ids=["holiday", "Saturday"])
def test_publishes_nothing_on_non_business_days(spark, folder, output, day):
    publisher = make_publisher(spark, folder, output)
    assert publisher.publish(WEDNESDAY.replace(day=day)).isEmpty()
    assert publisher.outbox.read().isEmpty()


def test_restart_after_failure_between_table_writes_creates_no_duplicates(
    spark, folder, output
):
    with stopping_at("publication", version=2):
        make_publisher(spark, folder, output).publish(WEDNESDAY)
    restarted = make_publisher(spark, folder, output)
    assert restarted.outbox.read().isEmpty()
    assert restarted.publish(WEDNESDAY.replace(minute=30)).count() == 14
    assert restarted.publish(WEDNESDAY.replace(hour=15)).isEmpty()
    assert restarted.outbox.read().count() == 2
    assert len(set(collect_sorted(restarted.variables.read(), "row_id"))) == 14
    assert restarted.variables.read().count() == 14


@pytest.mark.parametrize(
    ("deadline", "days_published"),
    [
        pytest.param(None, [26, 27, 28], id="without a deadline, still once a day"),
        pytest.param(1500, [26, 28], id="a deadline on the next day blocks that day"),
    ],
)
def test_deduplicates_against_earlier_publications(
    spark, tmp_path, output, deadline, days_published
):
    input_dir = network(tmp_path / "inputs", deadlines=(deadline, deadline))
    for day in (26, 26, 27, 28):
        publisher = make_publisher(spark, input_dir, output)
        publisher.publish(WEDNESDAY.replace(day=day))
    creation_times = collect_sorted(
        publisher.outbox.read().filter("user_id = 1"), "created_at"
    )
    assert [created_at.day for (created_at,) in creation_times] == days_published
    variable_counts_df = publisher.variables.read().groupBy("publication_id").count()
    publication_ids = collect_sorted(publisher.outbox.read(), "publication_id")
    assert collect_sorted(variable_counts_df) == [
        (publication_id, 7) for (publication_id,) in publication_ids
    ]
