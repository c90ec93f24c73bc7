"""Tests the advisor dashboard, built from published views, against hand-calculated values."""

from datetime import date, datetime

from brokerpulse.jobs.alerts import PUBLICATION, PUBLICATION_VARIABLE
from brokerpulse.jobs.attainment import ATTAINMENT
from brokerpulse.jobs.nightly import publish_outputs
from brokerpulse.jobs.portfolio import PORTFOLIO_ROOT
from brokerpulse.plans.reports.dashboard import build_advisor_dashboard
from brokerpulse.sources.schemas import to_ddl
from brokerpulse.sources.tables import StoredTable
from tests.support import make_df, collect_sorted, table

JUNE, MONDAY, TUESDAY = (date(2025, 6, day) for day in (1, 16, 17))


def test_dashboard_counts_only_current_rows(spark, tmp_path, output):
    def load_and_publish(spec, *rows):
        stored_table = StoredTable(spark, output, spec)
        stored_table.replace(make_df(spark, to_ddl(spec.columns), rows))
        stored_table.publish("desk")

    def make_publication(pub_id, user_id, month):
        return {
            "publication_id": pub_id,
            "user_id": user_id,
            "created_at": datetime(2025, month, 1),
        }

    tax_ids = {1: "07", 2: "07", 3: None, 4: "7"}
    users_df = table(
        spark,
        "staff_users",
        [{"user_id": user_id, "tax_id": tax_id} for user_id, tax_id in tax_ids.items()],
    )
    spark.sql(f"CREATE DATABASE desk LOCATION '{tmp_path}/database'")
    publish_outputs(spark, output, "desk")
    assert collect_sorted(build_advisor_dashboard(spark, "desk", users_df)) == []

    row = {"ref_month": JUNE, "as_of": TUESDAY, "advisor_id": "07"}
    load_and_publish(ATTAINMENT, row | {"advisor_id": "replaced", "premium_total": 99})
    load_and_publish(
        ATTAINMENT,
        row | {"premium_total": 5},
        row | {"budget": 8},
        row | {"advisor_id": None},
    )
    load_and_publish(
        PORTFOLIO_ROOT,
        row | {"as_of": MONDAY, "premium": 3},
        row | {"advisor_id": None},
    )
    load_and_publish(
        PUBLICATION, *map(make_publication, "abcde", (1, 2, 1, 3, 4), (6, 6, 5, 6, 6))
    )
    load_and_publish(
        PUBLICATION_VARIABLE,
        *[{"publication_id": pub_id, "run_date": JUNE} for pub_id in "aaacd"],
    )
    assert collect_sorted(build_advisor_dashboard(spark, "desk", users_df)) == [
        (JUNE, None, TUESDAY, 1, 0, 0, 1, 0, 0, 0, 0),
        (JUNE, "07", MONDAY, 2, 5, 8, 1, 3, 0, 2, 3),
    ]
    for spec in (ATTAINMENT, PORTFOLIO_ROOT, PUBLICATION, PUBLICATION_VARIABLE):
        assert spark.sql(f"SELECT * FROM desk.{spec.name}").dtypes == list(
            spec.columns.items()
        )
