"""Define comparison periods and sum monthly facts into period-suffixed columns.

Raw rows are first summed per key and month. That aggregate is narrow enough for code generation,
and its cost is independent of the number of periods or report months. Only its result, at most one
row per key and month, is mapped to the periods and summed again in an equally narrow step. Finally,
each period's sums become one array in the key's row, so no step updates a wide row.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from brokerpulse.functions.months import month_range, month_start
from brokerpulse.functions.numbers import from_units, to_units
from brokerpulse.operators.colocated import repartition_by_slot
from brokerpulse.operators.joins import union_all
from brokerpulse.sources.buckets import BUCKET_SLOT_COLUMN

CURRENT = "cur"

# Adds a month class's sums to a period's element-wise, ignoring nulls as SQL's sum does.
_MERGE_SUMS_LAMBDA = """(total, more) -> coalesce(
    zip_with(total, more, (a, b) -> coalesce(a + b, a, b)), total, more
)"""
_NULL_SUMS = "cast(NULL AS array<bigint>)"


@dataclass(frozen=True)
class Span:
    """The inclusive range of fact months that makes up ``period`` for ``report_month``."""

    report_month: date
    period: str
    first: date
    last: date


def period_month_offsets(
    month_number: int, aligned_january: bool = False
) -> dict[str, tuple[int, int]]:
    """Return each comparison period's start and end, in months before the report month.

    Year to date covers closed months only. January has none, so its ``ytd`` is January itself,
    ``ytd_ly`` is all of last year, and ``prev_ly`` equals ``prev``. With ``aligned_january``,
    ``ytd_ly`` and ``prev_ly`` are instead exactly twelve months before ``ytd`` and ``prev``.
    """
    offsets = {
        CURRENT: (0, 0),
        "cur_ly": (12, 12),
        "prev": (1, 1),
        "prev_ly": (13, 13),
        "ytd": (month_number - 1, 1),
        "ytd_ly": (month_number + 11, 13),
    }
    if month_number != 1:
        return offsets
    if aligned_january:
        return offsets | {"ytd": (0, 0), "ytd_ly": (12, 12)}
    return offsets | {"prev_ly": (1, 1), "ytd": (0, 0), "ytd_ly": (12, 1)}


PERIODS = tuple(period_month_offsets(1))


def comparison_spans(day: date, aligned_january: bool = False) -> dict[str, Span]:
    """Return the six comparison periods for the month containing ``day``."""
    return {
        period: Span(
            month_start(day), period, month_start(day, -first), month_start(day, -last)
        )
        for period, (first, last) in period_month_offsets(
            day.month, aligned_january
        ).items()
    }


@dataclass(frozen=True)
class PeriodMeasures:
    """The measures reported per period for the fact table ``name``, with their data types."""

    name: str
    by_period: Mapping[str, Mapping[str, str]]

    @property
    def cells(self) -> list[tuple[str, str, str]]:
        """All (period, measure, column name) tuples. Current-period columns have no suffix."""
        return [
            (period, measure, measure if period == CURRENT else f"{measure}_{period}")
            for period, measures in self.by_period.items()
            for measure in measures
        ]

    @property
    def measures(self) -> dict[str, str]:
        return {
            measure: self.by_period[period][measure]
            for period, measure, _ in self.cells
        }

    @property
    def columns(self) -> dict[str, str]:
        return {
            column: self.by_period[period][measure]
            for period, measure, column in self.cells
        }

    def has_rows(self, period: str) -> str:
        return f"_{self.name}_in_{period}"

    def sums_in(self, period: str) -> str:
        """Return the name of the array column holding a period's raw sums.

        The column's metadata lists the measures. The array is null if the period has no rows.
        """
        return f"_{self.name}_{period}"

    def values(self, sums_df: DataFrame) -> list[str]:
        """Return SQL expressions that extract the measure columns from ``sum_by_period`` output.

        ``sums_df`` may contain additional measures. A period with no rows yields 0, including for
        keys unmatched by an outer join. A period with only null values yields null.
        """
        column_types = self.columns
        schema = sums_df.schema
        select_exprs = []
        for period, measure, column in self.cells:
            sums_col = self.sums_in(period)
            index = schema[sums_col].metadata["measures"].index(measure)
            total = from_units(f"get({sums_col}, {index})", column_types[column])
            select_exprs.append(f"if({sums_col} IS NULL, 0, {total}) AS {column}")
        return select_exprs


def sum_by_period(
    facts: Sequence[tuple[PeriodMeasures, DataFrame]],
    keys: Sequence[str],
    spans: Sequence[Span],
    buckets: int | None = None,
) -> DataFrame:
    """Return one row of period sums per report month (``ref_month``) and key, scanning each fact once.

    Each period has ``has_rows`` and ``sums_in`` columns; use ``PeriodMeasures.values`` to extract
    the measures, which must be monetary amounts or counts. The result is partitioned by key into
    ``buckets`` partitions using ``repartition_by_slot``.

    A fact's months that belong to exactly the same periods form a month class and are summed
    together. Each key's few class sums are collected into one row and combined into periods, so
    rows are not duplicated for each period or report month they contribute to.
    """
    aggregated_dfs = []
    classes_by_period = defaultdict(list)
    class_ids = count()
    for layout, fact_df in facts:
        class_by_month = {}
        for class_spans, months in _group_months_by_spans(layout, spans).items():
            class_id = next(class_ids)
            class_by_month |= dict.fromkeys(months, class_id)
            for span in class_spans:
                classes_by_period[span.report_month, layout.name, span.period].append(
                    class_id
                )
        aggregated_dfs.append(
            _sum_measures_as_array(layout, fact_df, keys, class_by_month)
        )

    layout_periods = [
        (layout, period) for layout, _ in facts for period in layout.by_period
    ]
    report_structs, output_cols = [], []
    for month in sorted({span.report_month for span in spans}):
        fields = [
            _period_sums_sql(
                layout, period, classes_by_period[month, layout.name, period]
            )
            for layout, period in layout_periods
        ]
        report_structs.append(
            f"struct(DATE '{month}' AS ref_month, {', '.join(fields)})"
        )
    for layout, period in layout_periods:
        sums_col = layout.sums_in(period)
        output_cols.append(isnotnull(sums_col).alias(layout.has_rows(period)))
        if layout.by_period[period]:
            output_cols.append(
                col(sums_col).alias(
                    sums_col, metadata={"measures": list(layout.measures)}
                )
            )
    return (
        repartition_by_slot(union_all(*aggregated_dfs), keys, buckets)
        .groupBy(BUCKET_SLOT_COLUMN, *keys)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(month_class, sums))) AS _by_class"
            )
        )
        .selectExpr(
            BUCKET_SLOT_COLUMN, *keys, f"inline(array({', '.join(report_structs)}))"
        )
        .select(BUCKET_SLOT_COLUMN, "ref_month", *keys, *output_cols)
        .filter(
            " OR ".join(layout.has_rows(period) for layout, period in layout_periods)
        )
    )


def _group_months_by_spans(
    layout: PeriodMeasures, spans: Sequence[Span]
) -> dict[tuple[Span, ...], list[date]]:
    """Group a fact's months by the spans that contain them."""
    spans_by_month = defaultdict(list)
    months_by_spans = defaultdict(list)
    for span in spans:
        if span.period in layout.by_period:
            for month in month_range(span.first, span.last):
                spans_by_month[month].append(span)
    for month in sorted(spans_by_month):
        months_by_spans[tuple(spans_by_month[month])].append(month)
    return months_by_spans


def _sum_measures_as_array(
    layout: PeriodMeasures,
    fact_df: DataFrame,
    keys: Sequence[str],
    class_by_month: Mapping[date, int],
) -> DataFrame:
    """Sum the measures into one array per month class and key, so all facts share a schema."""
    month_literals = ", ".join(f"DATE '{month}'" for month in class_by_month)
    map_entries = ", ".join(
        f"DATE '{month}', {class_id}" for month, class_id in class_by_month.items()
    )
    sum_exprs = ", ".join(
        f"sum({to_units(name, data_type)})"
        for name, data_type in layout.measures.items()
    )
    return (
        fact_df.filter(f"ref_month IN ({month_literals})")
        .groupBy(expr(f"map({map_entries})[ref_month] AS month_class"), *keys)
        .agg(expr(f"cast(array({sum_exprs}) AS array<bigint>) AS sums"))
    )


def _period_sums_sql(
    layout: PeriodMeasures, period: str, class_ids: Sequence[int]
) -> str:
    """Return SQL for a period's ``sums_in`` column. With no measures, only its nullness matters."""
    class_sums = (
        ", ".join(f"_by_class[{class_id}]" for class_id in class_ids) or _NULL_SUMS
    )
    if len(class_ids) > 1 and layout.by_period[period]:
        return f"reduce(array({class_sums}), {_NULL_SUMS}, {_MERGE_SUMS_LAMBDA}) AS {layout.sums_in(period)}"
    return f"coalesce({class_sums}) AS {layout.sums_in(period)}"
