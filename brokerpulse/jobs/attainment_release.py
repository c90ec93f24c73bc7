"""Write-audit-publish for the attainment mart: readers see a month only after it reconciles."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr, lit

from brokerpulse.functions.months import month_start, yesterday
from brokerpulse.jobs.attainment import ATTAINMENT
from brokerpulse.operators.bounded import collect_distinct_values
from brokerpulse.plans.attainment.mart import MART_INPUTS, attainment_mart
from brokerpulse.plans.attainment.reconciliation import (
    BALANCE_CONDITION,
    EXCLUSION_COLUMNS,
    REPORT_COLUMNS,
    MartSources,
)
from brokerpulse.plans.attainment.run import AttainmentRun
from brokerpulse.sources.inputs import Tables
from brokerpulse.sources.schemas import columns_of_type
from brokerpulse.sources.scratch import staging
from brokerpulse.sources.tables import StoredTable, TableSpec

_RUN_COLUMNS = columns_of_type("date", "report_month", "as_of")

EXCLUSIONS = TableSpec(
    "attainment_left_out", _RUN_COLUMNS | EXCLUSION_COLUMNS, "report_month"
)
RECONCILIATION = TableSpec(
    "attainment_reconciliation",
    _RUN_COLUMNS | REPORT_COLUMNS | {"balanced": "boolean"},
    "report_month",
)


class ReconciliationError(RuntimeError):
    """A month of the mart failed reconciliation against its sources and was not published."""


@staging()
def release_attainment(
    spark: SparkSession,
    tables: Tables,
    output: str,
    as_of: date | None = None,
    aligned_january: bool = False,
) -> StoredTable:
    """Stage the month of ``as_of`` (default: yesterday) and publish it if all measures reconcile.

    Returns the reconciliation report table. The report and excluded rows are written either way.
    If a measure does not balance, this raises ``ReconciliationError``, the staged files are
    deleted, and readers continue to see the previous version of the month.
    """
    as_of = as_of or yesterday()
    run = AttainmentRun((as_of,), aligned_january)
    # Open each input once so that the mart and its reconciliation read the same files.
    tables = {name: tables[name] for name in MART_INPUTS}
    sources = MartSources(tables, as_of, aligned_january)
    run_columns = {"report_month": lit(month_start(as_of)), "as_of": lit(as_of)}
    mart = StoredTable(spark, output, ATTAINMENT)
    exclusions = mart.sibling(EXCLUSIONS)
    reports = mart.sibling(RECONCILIATION)
    with mart.staged(attainment_mart(tables, run), run.months) as load:
        exclusions.replace(
            sources.left_out_of(load.rows).withColumns(run_columns), run.months
        )
        report = sources.reconcile(load.rows, exclusions.read(run.months))
        reports.replace(
            report.withColumns(run_columns | {"balanced": expr(BALANCE_CONDITION)}),
            run.months,
        )
        if failed := collect_distinct_values(
            reports.read(run.months).filter("NOT balanced"), "measure"
        ):
            raise ReconciliationError(
                f"as of {as_of}, out of balance: {', '.join(sorted(failed))}"
            )
        load.approved = True
    return reports
