"""Publish alerts to the outbox."""

from collections.abc import Collection
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brokerpulse.functions.text import deterministic_id
from brokerpulse.operators.joins import anti_join
from brokerpulse.plans.alerts import messages, schedule
from brokerpulse.plans.alerts.activity import get_data_date
from brokerpulse.sources.codes import collect_holiday_dates
from brokerpulse.sources.inputs import Tables
from brokerpulse.sources.schemas import INPUT_SCHEMAS, columns_of_type
from brokerpulse.sources.scratch import materialize, staging
from brokerpulse.sources.tables import StoredTable, TableSpec

PUBLICATION = TableSpec(
    "publication", INPUT_SCHEMAS["alert_publications"], "trunc(created_at, 'month')"
)
PUBLICATION_VARIABLE = TableSpec(
    "publication_variable",
    columns_of_type("string", "row_id", "publication_id")
    | {"run_date": "date"}
    | messages.VARIABLE_COLUMNS,
    "run_date",
)


def open_outbox(spark: SparkSession, tables: Tables, output: str) -> StoredTable:
    """Open the outbox table, seeding it with the input publications if it is new."""
    outbox = StoredTable(spark, output, PUBLICATION)
    if outbox.version == 0:
        outbox.append(tables["alert_publications"])
    return outbox


class AlertPublisher:
    """Publishes the given alerts, by default only the inactivity alert, once per user per day.

    With ``alert_ids=None`` it publishes every alert that is due.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        output: str,
        alert_ids: Collection[int] | None = (messages.INACTIVITY_ALERT,),
    ):
        self.outbox = open_outbox(spark, tables, output)
        self.variables = StoredTable(spark, output, PUBLICATION_VARIABLE)
        self._tables = tables
        self._rules = tables["alert_rules"]
        if alert_ids is not None:
            self._rules = self._rules.filter(col("alert_id").isin(*alert_ids))

    @staging()
    def publish(
        self, run_time: datetime | None = None, include_absent: bool = False
    ) -> DataFrame:
        """Write the pending publications and their variables, and return the joined new rows.

        Variables are written first, because a publication may be sent as soon as it is in the
        outbox. If the job fails between the two writes, a retry finds the same publications
        pending with the same IDs and overwrites their variables.
        """
        run_time = run_time or datetime.now()
        run_date = run_time.date()
        pending = materialize(self._pending(run_time), "pending")
        published = self.outbox.read([])
        if not pending.isEmpty():
            retained_variables = anti_join(
                self.variables.read([run_date]), pending, ["publication_id"]
            )
            new_variables = self._variable_rows(pending, run_time, include_absent)
            self.variables.replace(
                retained_variables.unionByName(new_variables), [run_date]
            )
            published = self.outbox.append(pending)
        return published.join(self.variables.read([run_date]), "publication_id").select(
            *("publication_id", "alert_id", "user_id", "title", "template"),
            *("created_at", "due_at", "active", *messages.VARIABLE_COLUMNS),
        )

    @cached_property
    def _holidays(self) -> list[date]:
        return collect_holiday_dates(self._tables["code_lists"])

    def _pending(self, run_time: datetime) -> DataFrame:
        due_alerts = schedule.due_alerts(
            self._rules, self._holidays, run_time.date(), run_time.date()
        )
        users = self._tables["staff_users"]
        return schedule.pending_publications(
            due_alerts, users, self.outbox.read(), run_time
        )

    def _variable_rows(
        self, pending: DataFrame, run_time: datetime, include_absent: bool
    ) -> DataFrame:
        briefings = messages.advisor_briefings(
            self._tables, get_data_date(run_time), include_absent
        )
        return (
            messages.publication_variables(pending, self._rules, briefings, run_time)
            .withColumn(
                "row_id", deterministic_id(col("publication_id"), col("variable_id"))
            )
            .withColumn("run_date", lit(run_time.date()))
            .select(*PUBLICATION_VARIABLE.columns)
        )
