"""Premium, quote, budget and renewal measures per sales key and comparison period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from brokerpulse.functions.months import month_range, year_start
from brokerpulse.functions.numbers import MONEY, sums
from brokerpulse.operators.colocated import join_colocated
from brokerpulse.operators.joins import all_not_null_sql, join_lookup
from brokerpulse.operators.periods import (
    CURRENT,
    PERIODS,
    PeriodMeasures,
    Span,
    sum_by_period,
)
from brokerpulse.plans.attainment.grid import LEADS, MONTH_KEY
from brokerpulse.plans.attainment.run import AttainmentRun
from brokerpulse.plans.network import (
    SALES_KEY,
    get_current_brokers,
    folded,
    filter_motor_budget,
)
from brokerpulse.sources.buckets import (
    estimate_bucket_count,
    round_to_core_multiple,
    materialize_buckets,
)
from brokerpulse.sources.inputs import Tables
from brokerpulse.sources.schemas import (
    INPUT_SCHEMAS,
    PREMIUM,
    QUOTE,
    RENEWAL,
    RENEWAL_COUNTS,
    pick_columns,
)

# Each layout is named after its source table. Current-month premium is already in the grid.
PAST_PREMIUM = PeriodMeasures(
    "premium_monthly", {period: PREMIUM for period in PERIODS if period != CURRENT}
)
QUOTES = PeriodMeasures("quote_daily", dict.fromkeys(PERIODS, QUOTE))
BUDGET = PeriodMeasures(
    "broker_budget", dict.fromkeys((CURRENT, "ytd"), {"budget": MONEY})
)
RENEWALS = PeriodMeasures("renewal_monthly", {CURRENT: RENEWAL, "prev": RENEWAL_COUNTS})
ALL_MEASURES = (PAST_PREMIUM, QUOTES, BUDGET, RENEWALS)

_LOOKBACK = "lookback"
# A key is expected in the report month if any of these fact tables has it in the listed periods.
_PRESENCE_PERIODS = {
    PAST_PREMIUM.name: (_LOOKBACK, CURRENT),
    QUOTES.name: (_LOOKBACK,),
    RENEWALS.name: (_LOOKBACK,),
    BUDGET.name: (CURRENT,),
}


def compute_key_sums(
    tables: Tables, run: AttainmentRun, layouts: Sequence[PeriodMeasures]
) -> DataFrame:
    """Aggregate and materialize the history a run needs, scanning each fact table once.

    Returns one row per report month and key, with the raw sums of ``layouts``. ``is_sold`` flags
    keys with premium in the month. ``is_expected`` flags keys with a motor budget in the month, or
    with premium, quotes or renewals since January of last year. The result stays bucketed by key.
    """
    measures_by_table = {layout.name: layout.by_period for layout in layouts}
    facts, presence_conditions = [], []
    for name, periods in _PRESENCE_PERIODS.items():
        layout = PeriodMeasures(
            name, {period: {} for period in periods} | measures_by_table.get(name, {})
        )
        facts.append((layout, _prepare_fact(tables, name)))
        presence_conditions += map(layout.has_rows, periods)
    input_dfs = [tables[name] for name in _PRESENCE_PERIODS]
    num_buckets = round_to_core_multiple(
        input_dfs[0].sparkSession, estimate_bucket_count(input_dfs)
    )
    sums_df = sum_by_period(facts, SALES_KEY, _spans(run), num_buckets)
    flags = (
        f"{PAST_PREMIUM.has_rows(CURRENT)} AS is_sold",
        f"{' OR '.join(presence_conditions)} AS is_expected",
    )
    return materialize_buckets(sums_df.selectExpr("*", *flags), "sums", num_buckets)


def by_period(tables: Tables, run: AttainmentRun, layout: PeriodMeasures) -> DataFrame:
    """Sum a fact table into period-suffixed columns for each non-null key with rows in any period."""
    fact_df = _prepare_fact(tables, layout.name).filter(all_not_null_sql(SALES_KEY))
    eligible_df = fact_df.filter("held") if layout.name == BUDGET.name else fact_df
    sums_df = sum_by_period([(layout, eligible_df)], SALES_KEY, run.spans)
    return sums_df.selectExpr(*MONTH_KEY, *layout.values(sums_df))


def with_measures(
    grid_df: DataFrame, sums_df: DataFrame, layouts: Sequence[PeriodMeasures]
) -> DataFrame:
    """Join the period columns from ``compute_key_sums`` to the grid without shuffling either side.

    Only the lead row of each key gets the sums and its other rows get 0, so totals over the grid
    do not double-count fact rows.
    """
    joined_df = join_colocated(grid_df, sums_df, MONTH_KEY, only_where=LEADS)
    measure_exprs = [expr for layout in layouts for expr in layout.values(sums_df)]
    return joined_df.selectExpr(
        *[name for name in grid_df.columns if name != LEADS], *measure_exprs
    )


def monthly_sums(fact_df: DataFrame, layout: PeriodMeasures) -> DataFrame:
    """Pre-aggregate a fact table by month and key, as input to ``compute_key_sums`` or ``by_period``.

    The result depends on no other table, so it remains valid when the hierarchy changes.
    """
    normalized_df = (
        filter_motor_budget(fact_df) if layout.name == BUDGET.name else folded(fact_df)
    )
    return (
        normalized_df.groupBy(*MONTH_KEY)
        .agg(*sums(layout.measures))
        .toDF(*monthly_columns(layout))
    )


def monthly_columns(layout: PeriodMeasures) -> dict[str, str]:
    line_col = "unit" if layout.name == BUDGET.name else "line"
    return pick_columns(
        INPUT_SCHEMAS[layout.name],
        "ref_month",
        "broker_id",
        line_col,
        "sector",
        *layout.measures,
    )


def months_needed(layout: PeriodMeasures, run: AttainmentRun) -> list[date]:
    """Return the months that ``compute_key_sums`` reads from a fact table."""
    periods = {*layout.by_period, *_PRESENCE_PERIODS[layout.name]}
    spans = [span for span in _spans(run) if span.period in periods]
    return sorted(
        {month for span in spans for month in month_range(span.first, span.last)}
    )


def _spans(run: AttainmentRun) -> list[Span]:
    lookbacks = [
        Span(month, _LOOKBACK, year_start(month, -1), month) for month in run.months
    ]
    return run.spans + lookbacks


def _prepare_fact(tables: Tables, table_name: str) -> DataFrame:
    if table_name != BUDGET.name:
        return folded(tables[table_name])
    monthly_df = (
        filter_motor_budget(tables[table_name])
        .groupBy(*MONTH_KEY)
        .agg(*sums(BUDGET.measures))
    )
    # Budgets only apply to current brokers, so zero out those of brokers who have left.
    current_brokers_df = get_current_brokers(
        tables["broker_hierarchy"], lit(True).alias("held")
    )
    flagged_df = join_lookup(monthly_df, current_brokers_df, ["broker_id"])
    return flagged_df.withColumn("budget", F.expr("if(held, budget, 0)"))
