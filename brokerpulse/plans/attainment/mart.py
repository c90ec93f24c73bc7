"""The attainment mart: the grid joined with all period measures and targets (209 columns)."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from brokerpulse.functions.numbers import sum_measures
from brokerpulse.operators.colocated import join_colocated
from brokerpulse.operators.joins import join_null_safe
from brokerpulse.operators.periods import PeriodMeasures
from brokerpulse.plans.attainment.grid import (
    AMOUNTS,
    ATTRIBUTES,
    LEADS,
    MONTH_KEY,
    build_attainment_base,
)
from brokerpulse.plans.attainment.measures import (
    ALL_MEASURES,
    compute_key_sums,
    with_measures,
)
from brokerpulse.plans.attainment.run import AttainmentRun
from brokerpulse.plans.attainment.targets import (
    TARGET_KEY,
    TARGETS,
    funnel_needs,
    with_paces,
)
from brokerpulse.sources.buckets import (
    BUCKET_SLOT_COLUMN,
    get_bucket_count,
    materialize_buckets,
)
from brokerpulse.sources.codes import collect_holiday_dates
from brokerpulse.sources.inputs import Tables
from brokerpulse.sources.schemas import build_cast_exprs, pick_columns, columns_of_type
from brokerpulse.sources.scratch import materialize

MART_INPUTS = (
    *(layout.name for layout in ALL_MEASURES),
    *("broker_hierarchy", "hierarchy_history", "staff_users", "code_lists"),
)
MART_COLUMNS = {
    **columns_of_type("date", "ref_month", "as_of"),
    "broker_id": "bigint",
    **columns_of_type("string", "line", "sector"),
    **ATTRIBUTES,
    **AMOUNTS,
    **{
        name: data_type
        for layout in ALL_MEASURES
        for name, data_type in layout.columns.items()
    },
    **TARGETS,
}

_CONTROL_MEASURES = pick_columns(
    MART_COLUMNS,
    *(
        "premium_total",
        "premium_total_prev_ly",
        "premium_total_ytd",
        "premium_total_ytd_ly",
    ),
    *("budget", "budget_ytd", "quotes_net", "quotes_net_ytd", "renewed"),
    *("proposals_needed", "quotes_needed"),
)


@dataclass(frozen=True)
class MartBasis:
    """Materialized intermediate results, reusable for any as-of date in the months of ``run``."""

    run: AttainmentRun
    summed: DataFrame
    grid: DataFrame
    needs: DataFrame
    holidays: Sequence[date]


def attainment_mart(
    tables: Tables, run: AttainmentRun, history: Tables | None = None
) -> DataFrame:
    """Build the mart for every month in the run.

    ``history`` may provide each fact table's ``monthly_sums``, keyed by table name. In that case,
    only the report month's premium is read from the raw fact tables.
    """
    return build_mart_from_basis(build_mart_basis(tables, run, history), run)


def build_mart_basis(
    tables: Tables, run: AttainmentRun, history: Tables | None = None
) -> MartBasis:
    """Snapshot everything that ``attainment_mart`` needs from the current inputs."""
    return _build_basis_from_sums(
        compute_key_sums(history or tables, run, ALL_MEASURES), tables, run
    )


def build_mart_from_basis(basis: MartBasis, run: AttainmentRun) -> DataFrame:
    """Build the mart for a run covering some or all months of ``basis``."""
    if set(run.spans) - set(basis.run.spans):
        raise ValueError("the basis was made for other months or other January periods")
    mart = _assemble_mart(basis, run, ALL_MEASURES)
    return mart.withColumn("as_of", run.as_of()).selectExpr(*MART_COLUMNS)


def build_grid_with_targets(
    key_sums: DataFrame,
    tables: Tables,
    run: AttainmentRun,
    layouts: Sequence[PeriodMeasures] = (),
) -> DataFrame:
    """Build the grid with the period columns of ``layouts`` and each broker's sector targets.

    Targets are repeated on each of the broker's lines; sectors without targets get 0.
    """
    return _assemble_mart(_build_basis_from_sums(key_sums, tables, run), run, layouts)


def _build_basis_from_sums(
    key_sums: DataFrame, tables: Tables, run: AttainmentRun
) -> MartBasis:
    grid = materialize_buckets(
        build_attainment_base(key_sums, tables, run), "grid", get_bucket_count(key_sums)
    )
    codes = tables["code_lists"]
    return MartBasis(
        run,
        key_sums,
        grid,
        funnel_needs(grid, key_sums, codes),
        collect_holiday_dates(codes),
    )


def _assemble_mart(
    basis: MartBasis, run: AttainmentRun, layouts: Sequence[PeriodMeasures]
) -> DataFrame:
    """Join the grid, key sums and targets, computing target paces for the run's as-of dates.

    Primary rows (``leads``) make up nearly all of the grid. They stay colocated with the key sums,
    and the targets are shuffled to their buckets. Secondary rows get no sums and may have skewed
    keys, so they use a regular join whose partitions can be split.
    """
    in_run = col("ref_month").isin(run.months)
    key_sums, grid, needs = (
        df.filter(in_run) for df in (basis.summed, basis.grid, basis.needs)
    )
    join_keys = ["ref_month", *TARGET_KEY]
    broker_targets = with_paces(needs, run, basis.holidays)
    targets = materialize(
        broker_targets.select(*join_keys, struct(*TARGETS).alias("target")), "targets"
    )
    select_exprs = grid.drop(BUCKET_SLOT_COLUMN, LEADS).columns
    select_exprs += [
        f"if(target IS NULL, 0, target.{name}) AS {name}" for name in TARGETS
    ]
    period_columns = {
        name: data_type
        for layout in layouts
        for name, data_type in layout.columns.items()
    }

    primary_rows = grid.filter(LEADS)
    secondary_rows = grid.filter(f"NOT {LEADS}")
    targets_by_key = join_null_safe(primary_rows, targets, join_keys, "inner").select(
        BUCKET_SLOT_COLUMN, *MONTH_KEY, "target"
    )
    primary_rows = join_colocated(primary_rows, targets_by_key, MONTH_KEY)
    if layouts:
        primary_rows = with_measures(primary_rows, key_sums, layouts)
    secondary_rows = join_null_safe(secondary_rows, targets, join_keys).selectExpr(
        *select_exprs, *build_cast_exprs(period_columns, "0")
    )
    return primary_rows.selectExpr(*select_exprs, *period_columns).union(secondary_rows)


def control_totals(mart: DataFrame) -> DataFrame:
    """Compute row counts and control totals per month, territory and sector to reconcile a load."""
    return mart.groupBy("ref_month", "territory_id", "sector").agg(
        count("*").alias("mart_rows"), *sum_measures(**_CONTROL_MEASURES)
    )
