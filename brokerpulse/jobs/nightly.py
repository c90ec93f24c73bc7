"""Single entry point for the four nightly jobs."""

import logging
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from brokerpulse.functions.numbers import MONEY, zero_if_null
from brokerpulse.jobs.alerts import PUBLICATION, PUBLICATION_VARIABLE, AlertPublisher
from brokerpulse.jobs.attainment import ATTAINMENT, load_attainment
from brokerpulse.jobs.attainment_feed import update_attainment
from brokerpulse.jobs.attainment_release import release_attainment
from brokerpulse.jobs.portfolio import PORTFOLIO_ROOT, load_scorecard
from brokerpulse.jobs.proposals import PROPOSAL_STATUS, load_status
from brokerpulse.operators.joins import union_all
from brokerpulse.sources.inputs import open_inputs
from brokerpulse.sources.paths import SharedPath
from brokerpulse.sources.tables import StoredTable, TableSpec
from brokerpulse.sources.views import DATABASE_SETTING

JOB_NAMES = ("attainment", "portfolio", "proposals", "alerts")
ATTAINMENT_LOADERS = {
    "full": load_attainment,
    "incremental": update_attainment,
    "reconciled": release_attainment,
}

# Each output table and the column, if any, summed for its reconciliation control total.
_OUTPUTS = (
    (ATTAINMENT, "premium_total"),
    (PORTFOLIO_ROOT, "premium"),
    (PROPOSAL_STATUS, None),
    (PUBLICATION, None),
    (PUBLICATION_VARIABLE, None),
)

_log = logging.getLogger(__name__)


def run_nightly_jobs(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: datetime | None = None,
    jobs: Iterable[str] = JOB_NAMES,
    attainment_mode: str = "full",
) -> list[str]:
    """Run the ``jobs`` not yet completed for the date of ``run_time`` and return their names.

    ``source`` is the input folder or database, and the as-of date is the day before the run. Jobs
    are idempotent and are marked complete only after their tables are written, so an interrupted
    run can be recovered by rerunning it. ``attainment_mode`` is a key of ``ATTAINMENT_LOADERS``.
    """
    run_time = run_time or datetime.now()
    as_of = run_time.date() - timedelta(days=1)
    # Open all inputs eagerly to validate their schemas before anything is written.
    tables = dict(open_inputs(spark, source))
    steps: dict[str, Callable[[], object]] = {
        "attainment": lambda: ATTAINMENT_LOADERS[attainment_mode](
            spark, tables, output, as_of
        ),
        "portfolio": lambda: load_scorecard(spark, tables, output, as_of),
        "proposals": lambda: load_status(spark, tables, output, as_of),
        "alerts": lambda: AlertPublisher(spark, tables, output).publish(run_time),
    }
    marker_dir = SharedPath(spark, output) / "finished_jobs" / str(run_time.date())
    pending_jobs = [name for name in jobs if not (marker_dir / name).exists()]
    for name in pending_jobs:
        _log.info("running %s as of %s", name, as_of)
        steps[name]()
        (marker_dir / name).create_text(run_time.isoformat())
    if database := spark.conf.get(DATABASE_SETTING, None):
        publish_outputs(spark, output, database)
    return pending_jobs


def publish_outputs(spark: SparkSession, output: str, database: str) -> None:
    """Publish a view in ``database`` for each nightly output table, even if not yet loaded.

    This also refreshes any view left one load behind by an interrupted run.
    """
    for spec, _ in _OUTPUTS:
        StoredTable(spark, output, spec).publish(database)


def compute_control_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return the current row count and control total of each nightly output table."""

    def compute_table_totals(spec: TableSpec, amount_col: str | None) -> DataFrame:
        control_total = zero_if_null(F.sum(amount_col)) if amount_col else lit(None)
        df = StoredTable(spark, output, spec).read()
        return df.agg(
            lit(spec.name).alias("output_table"),
            count("*").alias("row_count"),
            control_total.cast(MONEY).alias("control_total"),
        )

    return union_all(
        *[compute_table_totals(spec, amount_col) for spec, amount_col in _OUTPUTS]
    )
