"""Queue the day's messages for delivery. This module does not send them."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from brokerpulse.functions.months import month_start
from brokerpulse.jobs.alerts import AlertPublisher
from brokerpulse.operators.joins import union_all, anti_join
from brokerpulse.plans.alerts.delivery import MESSAGE_COLUMNS, READY, render_messages
from brokerpulse.sources.inputs import Tables
from brokerpulse.sources.scratch import materialize, staging
from brokerpulse.sources.tables import StoredTable, TableSpec

_COLUMNS = {"publication_id": "string", "run_date": "date", **MESSAGE_COLUMNS}

QUEUED_MESSAGE = TableSpec("queued_message", _COLUMNS, "run_date")
HELD_MESSAGE = TableSpec("held_message", _COLUMNS, "run_date")


@staging()
def queue_messages(
    spark: SparkSession, tables: Tables, output: str, run_time: datetime | None = None
) -> DataFrame:
    """Publish all due alerts, queue or hold each message, and return all of the day's messages.

    Messages are rendered from the stored outbox, including publications from earlier that day but
    excluding the outbox's seed rows. Publications already queued or held are skipped, so the job
    is idempotent and an interrupted run can be resumed by rerunning it.
    """
    run_time = run_time or datetime.now()
    run_date = run_time.date()
    publisher = AlertPublisher(spark, tables, output, alert_ids=None)
    publisher.publish(run_time)
    queued, held = (
        StoredTable(spark, output, spec) for spec in (QUEUED_MESSAGE, HELD_MESSAGE)
    )

    def read_messages() -> DataFrame:
        return union_all(queued.read([run_date]), held.read([run_date]))

    published = _filter_by_created_date(
        publisher.outbox.read([month_start(run_date)]), run_date
    )
    processed = union_all(
        read_messages(), _filter_by_created_date(tables["alert_publications"], run_date)
    )
    pending = anti_join(published, processed, ["publication_id"])
    messages = render_messages(
        pending, publisher.variables.read([run_date]), tables["staff_users"]
    )
    messages = materialize(messages.withColumn("run_date", lit(run_date)), "messages")
    if not messages.isEmpty():
        queued.append(messages.filter(col("outcome") == READY))
        held.append(messages.filter(col("outcome") != READY))
    return read_messages()


def _filter_by_created_date(publications: DataFrame, created_date: date) -> DataFrame:
    return publications.filter(to_date("created_at") == created_date)
