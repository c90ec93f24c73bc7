"""Reconcile each summed column in one month of the mart against its source fact table.

Source totals are computed from the raw rows, independently of the mart's grouping and joins. Any
difference must be explained by specific excluded rows rather than derived by subtraction.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, explode, expr, isnull, length, lit, when

from brokerpulse.functions.months import month_range
from brokerpulse.functions.text import normalize_label
from brokerpulse.operators.joins import join_lookup, join_lookup_salted, union_all
from brokerpulse.operators.key_filters import build_join_prefilter
from brokerpulse.operators.periods import CURRENT, PeriodMeasures, comparison_spans
from brokerpulse.plans.attainment.grid import AMOUNTS
from brokerpulse.plans.attainment.measures import ALL_MEASURES, BUDGET, PAST_PREMIUM
from brokerpulse.plans.network import MOTOR, SALES_KEY, get_current_brokers, folded
from brokerpulse.sources.inputs import Tables
from brokerpulse.sources.schemas import INPUT_SCHEMAS, columns_of_type
from brokerpulse.sources.scratch import materialize

TOTAL_TYPE = "decimal(28,2)"

# Reasons a source row is excluded from the mart, in order of precedence.
NULL_KEY, UNKNOWN_BROKER, NO_ROW = REASONS = ("null_key", "unknown_broker", "no_row")

EXCLUSION_COLUMNS = columns_of_type("string", "fact", "period", "reason") | {
    name: dtype
    for layout in ALL_MEASURES
    for name, dtype in INPUT_SCHEMAS[layout.name].items()
    if name != "unit"
}
REPORT_COLUMNS = {
    "measure": "string",
    **{f"{account}_total": TOTAL_TYPE for account in ("source", *REASONS, "mart")},
}
BALANCE_CONDITION = "source_total = mart_total + " + " + ".join(
    f"{reason}_total" for reason in REASONS
)

# The mart is built from the current month's premium rows, so none of those are excluded.
_ALL_SUMS = (PeriodMeasures(PAST_PREMIUM.name, {CURRENT: AMOUNTS}), *ALL_MEASURES)
_SOURCE_MEASURES = list(
    dict.fromkeys(name for layout in _ALL_SUMS for name in layout.measures)
)
_MART_MEASURES = [name for layout in _ALL_SUMS for name in layout.columns]


class MartSources:
    """The source fact rows that feed the mart for the month of ``as_of``."""

    def __init__(self, tables: Tables, as_of: date, aligned_january: bool = False):
        self._tables = tables
        self._spans = comparison_spans(as_of, aligned_january)

    def left_out_of(self, mart_df: DataFrame) -> DataFrame:
        """Return each source row excluded from the stored month, once per period it falls in.

        Exclusion reasons are computed per distinct key. Only excluded keys are joined back to the
        raw rows.
        """
        source_df = union_all(*map(self._rows, ALL_MEASURES))
        source_keys_df = (
            folded(source_df).select("fact", *SALES_KEY).dropna().distinct()
        )
        mart_keys_df = mart_df.selectExpr(*SALES_KEY, "true AS has_row").distinct()
        brokers_df = get_current_brokers(
            self._tables["broker_hierarchy"], lit(True).alias("is_known")
        )
        reason = when((col("fact") == BUDGET.name) & isnull("is_known"), UNKNOWN_BROKER)
        reason = reason.when(isnull("has_row"), NO_ROW).alias("reason")
        flagged_df = join_lookup(
            join_lookup(source_keys_df, mart_keys_df, SALES_KEY),
            brokers_df,
            ["broker_id"],
        )
        reasons_df = materialize(
            flagged_df.select(_source_key(), reason).dropna(), "reasons"
        )

        keyed_df = source_df.select("*", _source_key())
        has_null_key = isnull("source_key")
        candidates_df = keyed_df.filter(
            has_null_key | build_join_prefilter(reasons_df, "source_key")
        )
        return (
            join_lookup_salted(candidates_df, reasons_df, "source_key")
            .withColumn("reason", when(has_null_key, NULL_KEY).otherwise(col("reason")))
            .filter("reason IS NOT NULL")
            .withColumn("period", explode("periods"))
            .selectExpr(*EXCLUSION_COLUMNS)
        )

    def reconcile(self, mart_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
        """Return the source total, excluded totals by reason and mart total for each summed column."""
        source_total_dfs = [
            self._rows(layout).groupBy("periods").agg(*_sums(list(layout.measures)))
            for layout in _ALL_SUMS
        ]
        period_totals_df = union_all(
            union_all(*source_total_dfs).selectExpr(
                "*", "explode(periods) AS period", "'source' AS account"
            ),
            excluded_df.groupBy("period", expr("reason AS account")).agg(
                *_sums(_SOURCE_MEASURES)
            ),
        )
        suffixed_measure = expr(
            f"if(period = '{CURRENT}', measure, measure || '_' || period)"
        )
        source_long_df = period_totals_df.unpivot(
            ["account", "period"], _SOURCE_MEASURES, "measure", "amount"
        )
        mart_totals_df = mart_df.agg(
            lit("mart").alias("account"), *_sums(_MART_MEASURES)
        )
        mart_long_df = mart_totals_df.unpivot(
            "account", _MART_MEASURES, "measure", "amount"
        )
        total_exprs = [
            f"cast(ifnull(sum(amount) FILTER (WHERE account || '_total' = '{name}'), 0) AS {TOTAL_TYPE})"
            f" AS {name}"
            for name in REPORT_COLUMNS
            if name != "measure"
        ]
        return (
            union_all(
                source_long_df.withColumn("measure", suffixed_measure), mart_long_df
            )
            .filter(col("measure").isin(_MART_MEASURES))
            .groupBy("measure")
            .agg(*map(expr, total_exprs))
        )

    def _rows(self, layout: PeriodMeasures) -> DataFrame:
        """Return a fact table's raw rows, each tagged with the layout ``periods`` it falls in."""
        fact_df = self._tables[layout.name]
        if layout is BUDGET:
            fact_df = fact_df.withColumnRenamed("unit", "line").filter(
                normalize_label("line") == MOTOR
            )
        periods_by_month = {}
        for period in layout.by_period:
            for month in month_range(
                self._spans[period].first, self._spans[period].last
            ):
                periods_by_month.setdefault(f"DATE '{month}'", []).append(f"'{period}'")
        entries = ", ".join(
            f"{month}, array({', '.join(periods)})"
            for month, periods in periods_by_month.items()
        )
        return fact_df.filter(
            f"ref_month IN ({', '.join(periods_by_month)})"
        ).selectExpr(
            "*", f"'{layout.name}' AS fact", f"map({entries})[ref_month] AS periods"
        )


def _source_key() -> Column:
    """Build a composite string key from the fact name and sales key.

    The key is null if any part is null. The line label is length-prefixed to avoid collisions.
    """
    line = normalize_label("line")
    parts = ("fact", "broker_id", length(line), line, normalize_label("sector"))
    return concat(*[token for part in parts for token in (part, lit(":"))]).alias(
        "source_key"
    )


def _sums(measures: list[str]) -> list[Column]:
    return [expr(f"cast(sum({name}) AS {TOTAL_TYPE}) AS {name}") for name in measures]
