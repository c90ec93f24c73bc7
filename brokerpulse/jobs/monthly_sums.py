"""Pre-aggregate the four motor fact tables by month and key to avoid recomputing history nightly.

Each month's sums are committed with its source row count. A closed month is recomputed only when
that count changes. Counting reads no key or measure columns; for a fact table partitioned by
month, it reads only the file footers, plus the load timestamps if a cutoff is set.

In-place updates do not change the row count. A refresh that compares contents detects them with a
monthly checksum, which reads the aggregated columns but shuffles only one row per month and task.
"""

import logging
from collections import ChainMap
from collections.abc import Collection
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from brokerpulse.functions.dates import timestamp_ntz_literal
from brokerpulse.functions.months import month_start
from brokerpulse.operators.bounded import collect_bounded
from brokerpulse.operators.joins import union_all
from brokerpulse.operators.periods import PeriodMeasures
from brokerpulse.plans.attainment.measures import (
    ALL_MEASURES,
    QUOTES,
    monthly_columns,
    monthly_sums,
    months_needed,
)
from brokerpulse.plans.attainment.run import AttainmentRun
from brokerpulse.sources.inputs import Tables
from brokerpulse.sources.tables import StoredTable, TableSpec

MONTHLY_SUMS = {
    layout.name: TableSpec(
        f"{layout.name}_sums", monthly_columns(layout), "ref_month", rebalanced=False
    )
    for layout in ALL_MEASURES
}

# Sentinel row count for an open month, whose rows may still be updated in place.
_OPEN = "open"

_log = logging.getLogger(__name__)


class _SourceStats(NamedTuple):
    """A month's source row count and checksum. The checksum is empty if no rows were hashed."""

    rows: int | str = 0
    checksum: str = ""


def refresh_monthly_sums(
    spark: SparkSession,
    tables: Tables,
    output: str,
    run: AttainmentRun,
    loaded_before: datetime | None = None,
    restated: Collection[date] = (),
    compare_contents: bool = False,
) -> Tables:
    """Refresh the sums that ``run`` needs and return ``tables`` with them in place of the facts.

    Recomputes the report month, the previously open month, and months whose row count changed.
    To pick up in-place updates to a closed month, list it in ``restated`` or set
    ``compare_contents``, which also recomputes months last aggregated without a checksum. Quotes
    loaded at or after ``loaded_before`` are excluded. Each fact is committed separately, so the
    next run completes an interrupted refresh.
    """
    facts = {
        layout.name: tables[layout.name].filter(
            col("ref_month").isin(months_needed(layout, run))
        )
        for layout in ALL_MEASURES
    }
    if loaded_before is not None:
        before_cutoff = col("loaded_at") < timestamp_ntz_literal(loaded_before)
        facts[QUOTES.name] = facts[QUOTES.name].filter(before_cutoff)
    source_stats = _collect_source_stats(facts, compare_contents)
    forced_months = {*map(month_start, restated), *run.months}
    aggregates = {}
    for layout in ALL_MEASURES:
        table = StoredTable(spark, output, MONTHLY_SUMS[layout.name])
        stats = (
            dict.fromkeys(months_needed(layout, run), _SourceStats())
            | source_stats[layout.name]
        )
        stats |= dict.fromkeys(run.months, _SourceStats(_OPEN))
        stale_months = sorted(
            forced_months
            | {
                month
                for month in stats
                if _has_source_changed(table, month, stats[month])
            }
        )
        _log.info(
            "%s: summing %s",
            layout.name,
            ", ".join(f"{month:%Y-%m}" for month in stale_months),
        )
        checkpoints = {}
        for month in stale_months:
            # A restated month that this run does not need is cleared, then recomputed on demand.
            checkpoints.update(
                zip(
                    _checkpoint_keys(month),
                    stats.get(month, _SourceStats()),
                    strict=True,
                )
            )
        source_df = facts[layout.name].filter(col("ref_month").isin(stale_months))
        table.replace(monthly_sums(source_df, layout), stale_months, checkpoints)
        aggregates[layout.name] = table.read(stats)
    return ChainMap(aggregates, tables)


def _collect_source_stats(
    facts: dict[str, DataFrame], with_checksums: bool
) -> dict[str, dict[date, _SourceStats]]:
    """Collect stats for the non-empty months of each fact table in a single job."""
    row_hashes = [
        facts[layout.name].selectExpr(
            f"'{layout.name}' AS fact",
            "ref_month",
            f"cast({_row_hash(layout) if with_checksums else 'NULL'} AS decimal(20,0)) AS hash",
        )
        for layout in ALL_MEASURES
    ]
    agg_exprs = count("*"), expr("ifnull(string(sum(hash)), '')")
    monthly_stats = union_all(*row_hashes).groupBy("fact", "ref_month").agg(*agg_exprs)
    source_stats = {name: {} for name in facts}
    for name, month, row_count, checksum in collect_bounded(monthly_stats):
        source_stats[name][month] = _SourceStats(row_count, checksum)
    return source_stats


def _row_hash(layout: PeriodMeasures) -> str:
    """Return SQL for a row hash, with a null flag per column because xxhash64 skips nulls."""
    return f"xxhash64({', '.join(f'{name}, isnull({name})' for name in monthly_columns(layout))})"


def _checkpoint_keys(month: date) -> tuple[str, str]:
    return str(month), f"{month} checksum"


def _has_source_changed(
    table: StoredTable, month: date, current_stats: _SourceStats
) -> bool:
    stored_count, stored_checksum = map(table.marks.get, _checkpoint_keys(month))
    return current_stats.rows != stored_count or current_stats.checksum not in (
        "",
        stored_checksum,
    )
