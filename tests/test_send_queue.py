"""Test message rendering and queueing. All names, texts and phone numbers are synthetic."""

from datetime import datetime

import pytest

from brokerpulse.jobs.alerts import AlertPublisher
from brokerpulse.jobs.send_queue import HELD_MESSAGE, QUEUED_MESSAGE, queue_messages
from brokerpulse.plans.alerts.delivery import render_messages
from brokerpulse.plans.alerts.messages import VARIABLE_COLUMNS
from brokerpulse.sources.inputs import InputFolder
from brokerpulse.sources.schemas import to_ddl
from brokerpulse.sources.tables import StoredTable
from tests.support import make_df, collect_sorted, stopping_at, table, write_inputs

WEDNESDAY = datetime(2000, 6, 21, 8)

# Each case: phone, template, variables (id, name, value, check_empty), expected message and outcome.
TEMPLATE_CASES = [
    ("0", "{a}, {a}\n{b}", [(1, "a", "x", 1), (2, "b", None, 0)], "x, x\n", "ready"),
    (
        "0",
        "{a}{b}",
        [(1, "a", r"$1\n{b}", 0), (2, "b", "{a}", 0)],
        r"$1\n{b}{a}",
        "ready",
    ),
    (
        "0",
        "{A} { a} {{a}} {a }{ {",
        [(1, "a", "x", 0)],
        "{A} { a} {x} {a }{ {",
        "ready",
    ),
    (
        "0",
        "{a}",
        [(None, "a", "z", 0), (2, "a", "y", 0), (1, "a", "x", 0)],
        "x",
        "ready",
    ),
    ("0", "{}{.*}{ab}🙂", [(1, "", "x", 0), (2, ".*", "y", 0)], "xy{ab}🙂", "ready"),
    (
        "0",
        "{a}b}{null}",
        [(1, "a}b", "x", 0), (2, None, "y", None)],
        "{a}b}{null}",
        "ready",
    ),
    ("0", "{a}", [], "{a}", "ready"),
    ("0", "text", [(1, None, "", 1)], "text", "empty_value"),
    ("0", "{a}", [(1, "a", None, 1)], "", "no_text"),
    ("0", None, [(1, "a", "x", 0)], None, "no_text"),
    ("", "", [(1, "a", None, 1)], "", "no_phone"),
]


def test_rendering_substitutes_values_literally_and_reports_first_hold_reason(spark):
    publications = []
    variables = []
    users = []
    expected = []
    for case_id, (phone, template, case_variables, *expected_values) in enumerate(
        TEMPLATE_CASES
    ):
        user = {"user_id": case_id}
        publications.append(
            user | {"publication_id": str(case_id), "template": template}
        )
        variables += [(str(case_id), *variable) for variable in case_variables]
        users.append(user | {"phone": phone})
        expected.append((case_id, *expected_values))
    messages_df = render_messages(
        table(spark, "alert_publications", publications),
        make_df(spark, f"publication_id string, {to_ddl(VARIABLE_COLUMNS)}", variables),
        table(spark, "staff_users", users),
    )
    assert collect_sorted(messages_df, "user_id", "message", "outcome") == expected


@pytest.fixture
def tables(spark, tmp_path):
    rule = {
        "active": 1,
        "template": "Olá {nome}",
        "schedules": [{"period_type": 1}],
        "variables": [{"variable_id": 39, "variable_name": "nome", "check_empty": 1}],
    }
    existing_publication = {
        "publication_id": "earlier",
        "alert_id": 3,
        "user_id": 1,
        "created_at": WEDNESDAY,
    }
    input_dir = write_inputs(
        tmp_path / "inputs",
        alert_rules=[rule | {"alert_id": alert_id} for alert_id in (3, 19)],
        alert_publications=[existing_publication],
        staff_users=[
            {"user_id": 1, "user_name": "Ana Exemplo", "phone": "0", "active": 1},
            {"user_id": 2, "phone": "0", "active": 1},
        ],
    )
    return InputFolder(spark, input_dir)


def test_messages_from_any_publisher_are_stored_exactly_once_after_crash(
    spark, tables, output
):
    AlertPublisher(spark, tables, output).publish(WEDNESDAY)
    with stopping_at(HELD_MESSAGE.name, version=1):
        queue_messages(spark, tables, output, WEDNESDAY)
    for hour in (9, 10):
        assert (
            queue_messages(spark, tables, output, WEDNESDAY.replace(hour=hour)).count()
            == 4
        )
    queued_table, held_table = (
        StoredTable(spark, output, spec) for spec in (QUEUED_MESSAGE, HELD_MESSAGE)
    )
    columns = ("alert_id", "user_id", "message", "outcome")
    assert collect_sorted(queued_table.read(), *columns) == [
        (alert_id, 1, "Olá ANA", "ready") for alert_id in (3, 19)
    ]
    assert collect_sorted(held_table.read(), *columns) == [
        (alert_id, 2, "Olá ", "empty_value") for alert_id in (3, 19)
    ]


def test_no_messages_are_queued_on_non_business_day(spark, tables, output):
    assert queue_messages(spark, tables, output, WEDNESDAY.replace(day=24)).isEmpty()
