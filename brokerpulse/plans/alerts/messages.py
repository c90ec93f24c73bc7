"""Digest text and template variables for publications."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    format_string,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from brokerpulse.functions.dates import month_name
from brokerpulse.functions.months import month_start
from brokerpulse.functions.numbers import zero_if_null
from brokerpulse.functions.text import format_percent, truncate_text
from brokerpulse.operators.joins import join_lookup
from brokerpulse.operators.ranking import top_k_per_group
from brokerpulse.plans.alerts import activity
from brokerpulse.sources.inputs import Tables
from brokerpulse.sources.scratch import materialize

# Alert ids from the rule table, grouped by message content.
INACTIVITY_ALERT = 19
NEXT_MONTH_ALERTS = (2, 15)
DIGEST_ALERTS = (7, 18, 19)
COVERAGE_ALERTS = (18, 19)

# Variable ids from the rule table.
MONTH_VARIABLE = 8
IMAGE_VARIABLE = 28
FIRST_NAME_VARIABLE = 39
DIGEST_VARIABLE = 40
ROOTS_SEEN_VARIABLE = 41
COVERAGE_VARIABLE = 42

VARIABLE_COLUMNS = {
    "variable_id": "bigint",
    "variable_name": "string",
    "variable_value": "string",
    "check_empty": "int",
}


@dataclass(frozen=True)
class DigestFormat:
    """Digest formatting options. Backslashes are literal because the delivery service parses them.

    ``line`` is formatted with the broker name, peak month, peak quotes, previous month and
    previous-month quotes.
    """

    header: str = "Destacamos 5 corretores: \n" + r"\\n"
    line: str = (
        r"%s | Pico de Cotações: %s - %s | Qtd de Cotações mês anterior: %s - %s\\n"
    )
    unknown_month: str = "Não informado"
    roots: int = 5
    name_width: int = 20


def alert_digest(
    summary: DataFrame, data_date: date, style: DigestFormat = DigestFormat()
) -> DataFrame:
    """Build each advisor's digest, listing the inactive roots with the lowest daily average.

    Roots with a null name count toward the limit but are omitted from the text.
    """
    least_active_roots = top_k_per_group(
        summary.filter("advisor_id IS NOT NULL"),
        ["advisor_id"],
        ["daily_avg", "root_id"],
        style.roots,
    )
    line = format_string(
        style.line,
        truncate_text(col("broker_name"), style.name_width),
        coalesce(month_name("peak_month"), lit(style.unknown_month)),
        "peak_quotes",
        month_name(lit(month_start(data_date, -1))),
        "prev_quotes",
    )
    ranked_line = when(isnotnull("broker_name"), struct("place", line.alias("line")))
    lines = sort_array(collect_list(ranked_line))["line"]
    text = concat(lit(style.header), array_join(lines, "\n"))
    return least_active_roots.groupBy("advisor_id").agg(
        count("*").cast("int").alias("root_count"),
        when(size(lines) > 0, text).otherwise("").alias("digest"),
    )


def advisor_briefings(
    tables: Tables, data_date: date, include_absent: bool = False
) -> DataFrame:
    """Return each advisor's digest and coverage."""
    eligible = activity.eligible_brokers(
        tables["broker_hierarchy"], tables["staff_users"]
    )
    eligible = materialize(eligible, "eligible")
    quotes = tables["quote_daily"]
    month_history = activity.materialize_current_month(quotes, eligible, data_date)
    summary = activity.inactive_summary(
        quotes, eligible, month_history, data_date, include_absent
    )
    digests = alert_digest(summary, data_date)
    coverage = activity.advisor_coverage(month_history, eligible, data_date)
    return digests.join(coverage, "advisor_id", "full")


def publication_variables(
    publications: DataFrame, rules: DataFrame, briefings: DataFrame, run_time: datetime
) -> DataFrame:
    """Return one row per pending publication and variable configured for its alert."""
    briefings_by_tax_id = briefings.withColumnRenamed("advisor_id", "tax_id")
    return (
        join_lookup(publications, briefings_by_tax_id, ["tax_id"])
        .join(_configured_variables(rules), "alert_id")
        .withColumn("variable_value", _variable_value(run_time.date()))
        .select("publication_id", "alert_id", "user_id", *VARIABLE_COLUMNS)
    )


def _configured_variables(rules: DataFrame) -> DataFrame:
    """Return each alert's variables and latest image URL, keeping the first entry per variable id."""
    exploded = rules.selectExpr(
        "alert_id",
        "array_max(images).url AS image_url",
        "posexplode(variables) AS (entry_no, entry)",
    ).select("alert_id", "image_url", "entry_no", "entry.*")
    return top_k_per_group(exploded, ["alert_id", "variable_id"], ["entry_no"], 1)


def _variable_value(run_date: date) -> Column:
    def matches_variable(variable_id: int, *alert_ids: int) -> Column:
        is_variable = col("variable_id") == variable_id
        return (
            is_variable & col("alert_id").isin(*alert_ids) if alert_ids else is_variable
        )

    return (
        when(
            matches_variable(MONTH_VARIABLE, *NEXT_MONTH_ALERTS),
            f"{month_start(run_date, 1):%m/%Y}",
        )
        .when(matches_variable(MONTH_VARIABLE), f"{run_date:%m/%Y}")
        .when(matches_variable(IMAGE_VARIABLE, INACTIVITY_ALERT), col("image_url"))
        .when(matches_variable(FIRST_NAME_VARIABLE), col("first_name"))
        .when(
            matches_variable(DIGEST_VARIABLE, *DIGEST_ALERTS),
            coalesce("digest", lit("")),
        )
        .when(
            matches_variable(ROOTS_SEEN_VARIABLE, *COVERAGE_ALERTS),
            zero_if_null("roots_seen").cast("string"),
        )
        .when(
            matches_variable(COVERAGE_VARIABLE, *COVERAGE_ALERTS),
            format_percent(zero_if_null("coverage_pct")),
        )
        .otherwise("")
    )
