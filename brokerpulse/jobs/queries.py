"""Trial runs: each query runs a job in a new scratch folder and returns the job's output."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brokerpulse.defaults import AS_OF, RUN_TIME
from brokerpulse.functions.months import (
    month_end,
    month_start,
    snapshot_key,
    year_start,
)
from brokerpulse.jobs import nightly, proposals, restatements
from brokerpulse.jobs.alerts import AlertPublisher, open_outbox
from brokerpulse.jobs.attainment import backfill_attainment, load_attainment
from brokerpulse.jobs.attainment_feed import update_attainment
from brokerpulse.jobs.attainment_release import release_attainment
from brokerpulse.jobs.portfolio import load_scorecard, load_scorecard_history
from brokerpulse.jobs.send_queue import queue_messages
from brokerpulse.plans.alerts import schedule
from brokerpulse.plans.alerts.delivery import MESSAGE_COLUMNS
from brokerpulse.plans.alerts.messages import INACTIVITY_ALERT
from brokerpulse.plans.attainment.mart import control_totals, build_mart_basis
from brokerpulse.plans.attainment.reconciliation import REPORT_COLUMNS
from brokerpulse.plans.attainment.run import AttainmentRun
from brokerpulse.plans.estimates.volumes import estimate_rolling_proposals
from brokerpulse.plans.hierarchy.history import summarize_branch_moves
from brokerpulse.plans.proposals.status import filter_month_end_snapshot
from brokerpulse.plans.reports.dashboard import build_advisor_dashboard
from brokerpulse.sources.codes import collect_holiday_dates
from brokerpulse.sources.inputs import InputFolder, open_inputs, read_table
from brokerpulse.sources.scratch import create_scratch_folder, staging
from brokerpulse.sources.tables import StoredTable
from brokerpulse.sources.views import create_scratch_database


def nightly_run(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each table's row count before and after a nightly run restarted after two jobs."""
    output = create_scratch_folder(spark, "trial")
    open_outbox(spark, open_inputs(spark, folder), output)
    before = nightly.compute_control_totals(spark, output)
    nightly.run_nightly_jobs(spark, folder, output, run_time, nightly.JOB_NAMES[:2])
    nightly.run_nightly_jobs(spark, folder, output, run_time)
    after = nightly.compute_control_totals(spark, output).withColumnRenamed(
        "row_count", "rows_after"
    )
    return before.selectExpr("output_table", "row_count AS rows_before").join(
        after, "output_table"
    )


def catalog_outputs(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME,
    database: str | None = None,
) -> DataFrame:
    """Build the advisor dashboard from catalog views after repeated loads of the output tables.

    The mart and the scorecard are loaded for the end of last month and for the two days before the
    run, and the alert runs twice. The views persist in ``database`` (default: a new database).
    """
    tables, output = _set_up_scratch_run(spark, folder)
    database = database or create_scratch_database(spark, "trial")
    one_day = timedelta(days=1)
    as_of = run_time.date() - one_day
    previous_month_end = month_start(as_of) - one_day
    with staging():
        basis = build_mart_basis(tables, AttainmentRun((previous_month_end, as_of)))
        for day in (previous_month_end, as_of - one_day, as_of):
            load_attainment(spark, tables, output, day, basis=basis).publish(database)
            load_scorecard(spark, tables, output, day).publish(database)
    for _ in range(2):
        publisher = AlertPublisher(spark, tables, output)
        publisher.publish(run_time)
        publisher.variables.publish(database)
        publisher.outbox.publish(database)
    return build_advisor_dashboard(spark, database, tables["staff_users"])


def attainment_backfill(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill the attainment mart for the year to date and return its control totals."""
    mart = backfill_attainment(
        spark, *_set_up_scratch_run(spark, folder), year_start(as_of), as_of
    )
    return control_totals(mart.read())


def attainment_change_feed(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the mart's change feed since the month's first nightly run.

    That run is as of the first of the month and includes only quotes loaded before it started.
    """
    tables, output = _set_up_scratch_run(spark, folder)
    as_of = run_time.date() - timedelta(days=1)
    first_run_time = datetime.combine(as_of.replace(day=2), run_time.time())
    update_attainment(
        spark, tables, output, month_start(as_of), loaded_before=first_run_time
    )
    return (
        update_attainment(spark, tables, output, as_of)
        .read()
        .drop("mart_version", "ref_month")
    )


def attainment_reconciliation(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile each summed mart column against its source, listing exclusions and reasons."""
    return (
        release_attainment(spark, *_set_up_scratch_run(spark, folder), as_of)
        .read()
        .select(*REPORT_COLUMNS)
    )


def portfolio_scorecard(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Load and return the month's scorecard: each broker group's ratios and warning flags."""
    return load_scorecard(spark, *_set_up_scratch_run(spark, folder), as_of).read(
        [month_start(as_of)]
    )


def scorecard_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return a new scorecard table after its initial load, which covers every month."""
    return load_scorecard_history(spark, *_set_up_scratch_run(spark, folder)).read()


def refreshed_scorecard(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the full scorecard table after the nightly load overwrites the as-of month."""
    return _refresh_scorecard(spark, folder, as_of).read()


def scorecard_load_audit(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the rows deleted and inserted per month by the history load and the nightly load."""
    return _refresh_scorecard(spark, folder, as_of).audit()


def proposal_status(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Load and return each motor proposal's month-end snapshot status after rejections."""
    table = proposals.load_status(spark, *_set_up_scratch_run(spark, folder), as_of)
    return table.read([snapshot_key(as_of)]).drop("snapshot_key")


def proposal_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all snapshots in order and return each proposal's current state."""
    return proposals.upsert_snapshots(spark, *_set_up_scratch_run(spark, folder)).read()


def proposal_documents_replace(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Load earlier snapshots, upsert the as-of snapshot by proposal and return all documents."""
    documents = read_table(spark, folder, "proposal_fact")
    output = create_scratch_folder(spark, "trial")
    earlier_snapshots = documents.filter(col("snapshot_key") < snapshot_key(as_of))
    proposals.replace_documents(spark, earlier_snapshots, output)
    return proposals.replace_documents(
        spark, filter_month_end_snapshot(documents, as_of), output
    ).read()


def approx_rolling_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate three-month and cumulative distinct proposals per territory from stored sketches."""
    return estimate_rolling_proposals(
        proposals.load_sketches(spark, *_set_up_scratch_run(spark, folder)).read()
    )


def inactivity_alerts(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the day's inactivity alerts and return the new publications with their variables."""
    return AlertPublisher(spark, *_set_up_scratch_run(spark, folder)).publish(run_time)


def outbox_after_run(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the full outbox after publishing the inactivity alert to users not yet notified."""
    publisher = AlertPublisher(spark, *_set_up_scratch_run(spark, folder))
    publisher.publish(run_time)
    return publisher.outbox.read()


def alert_send_queue(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the day's rendered messages for all alerts, both queued and held."""
    return queue_messages(spark, *_set_up_scratch_run(spark, folder), run_time).select(
        *MESSAGE_COLUMNS
    )


def alert_daily_runs(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME,
    runs_per_day: int = 2,
) -> DataFrame:
    """Return the inactivity alert's recipients over ``runs_per_day`` daily runs until month end.

    The schedule is simulated on an isolated outbox, so no messages are sent.
    """
    tables, output = _set_up_scratch_run(spark, folder)
    outbox = open_outbox(spark, tables, output)
    before = outbox.read()
    holidays = collect_holiday_dates(tables["code_lists"])
    rules = tables["alert_rules"].filter(col("alert_id") == INACTIVITY_ALERT)
    users = tables["staff_users"]
    for day in range(run_time.day, month_end(run_time.date()).day + 1):
        simulated_time = run_time.replace(day=day)
        for _ in range(runs_per_day):
            due = schedule.due_alerts(
                rules, holidays, simulated_time.date(), simulated_time.date()
            )
            outbox.append(
                schedule.pending_publications(due, users, outbox.read(), simulated_time)
            )
    new_publications = outbox.read().join(before, "publication_id", "left_anti")
    return new_publications.selectExpr(
        "date(created_at) AS run_date",
        "user_id",
        "publication_id",
        "created_at",
        "due_at",
    )


def late_quote_restatement(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the changes to monthly quote totals from rows loaded since the first of the month."""
    tables, output = _set_up_scratch_run(spark, folder)
    cutoff = datetime.combine(month_start(as_of), time.min)
    before = restatements.restate_quote_totals(
        spark, tables, output, loaded_before=cutoff
    )
    after = restatements.restate_quote_totals(
        spark, tables, output, loaded_since=cutoff
    )
    return restatements.get_changed_totals(before.read(), after.read())


def premium_on_current_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the premium moved between branches by restating history on the current hierarchy."""
    return summarize_branch_moves(
        restatements.load_restated_premium(
            spark, *_set_up_scratch_run(spark, folder)
        ).read()
    )


def _set_up_scratch_run(spark: SparkSession, folder: str) -> tuple[InputFolder, str]:
    return InputFolder(spark, folder), create_scratch_folder(spark, "trial")


def _refresh_scorecard(spark: SparkSession, folder: str, as_of: date) -> StoredTable:
    tables, output = _set_up_scratch_run(spark, folder)
    load_scorecard_history(spark, tables, output)
    return load_scorecard(spark, tables, output, as_of)
