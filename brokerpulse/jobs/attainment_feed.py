"""Incrementally update the attainment mart from stored monthly sums and publish a change feed.

A downstream replica bootstraps from any version of the mart, then applies later feed versions in
order. The initial load of an empty mart therefore publishes no changes.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from brokerpulse.functions.months import yesterday
from brokerpulse.jobs.attainment import ATTAINMENT
from brokerpulse.jobs.monthly_sums import refresh_monthly_sums
from brokerpulse.plans.attainment.changes import CHANGE_COLUMNS, diff_measures
from brokerpulse.plans.attainment.mart import attainment_mart
from brokerpulse.plans.attainment.run import AttainmentRun
from brokerpulse.sources.inputs import Tables
from brokerpulse.sources.scratch import staging
from brokerpulse.sources.tables import StoredTable, TableSpec

ATTAINMENT_CHANGES = TableSpec(
    "attainment_changes",
    {"mart_version": "int", **CHANGE_COLUMNS},
    "mart_version",
    rebalanced=False,
)

_START_VERSION_KEY = "version that the feed starts from"
_PUBLISHED_VERSION_KEY = "last mart version published"


@staging()
def update_attainment(
    spark: SparkSession,
    tables: Tables,
    output: str,
    as_of: date | None = None,
    loaded_before: datetime | None = None,
    restated: Collection[date] = (),
    aligned_january: bool = False,
    compare_contents: bool = False,
) -> StoredTable:
    """Overwrite the month of ``as_of`` (default: yesterday) and return the change feed table.

    See ``refresh_monthly_sums`` for ``loaded_before``, ``restated`` and ``compare_contents``. The
    feed commits its rows together with the resulting mart version and always resumes from that
    checkpoint. A rerun therefore publishes no duplicates and picks up any changes that an
    interrupted run left unpublished. Intervening loads by other jobs are published as well.
    """
    run = AttainmentRun((as_of or yesterday(),), aligned_january)
    mart, feed = (
        StoredTable(spark, output, spec) for spec in (ATTAINMENT, ATTAINMENT_CHANGES)
    )
    history = refresh_monthly_sums(
        spark, tables, output, run, loaded_before, restated, compare_contents
    )
    start_version = mart.marks.get(_START_VERSION_KEY, max(mart.version, 1))
    mart.replace(
        attainment_mart(tables, run, history),
        run.months,
        {_START_VERSION_KEY: start_version},
    )

    published_version = feed.marks.get(_PUBLISHED_VERSION_KEY, start_version)
    if published_version < mart.version:
        changes = diff_measures(*mart.changed_since(published_version))
        versioned_changes = changes.withColumn("mart_version", lit(mart.version))
        feed.append(versioned_changes, {_PUBLISHED_VERSION_KEY: mart.version})
    return feed
