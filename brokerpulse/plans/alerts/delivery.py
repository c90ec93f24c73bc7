"""Render publications and their template variables into user messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    isnull,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from brokerpulse.sources.schemas import columns_of_type

READY = "ready"

MESSAGE_COLUMNS = {
    **columns_of_type("bigint", "alert_id", "user_id"),
    **columns_of_type("string", "phone", "title"),
    "due_at": "timestamp_ntz",
    **columns_of_type("string", "message", "outcome"),
}

# Every character belongs to exactly one token: a {placeholder}, literal text, or an unmatched "{".
_TEMPLATE_TOKEN_PATTERN = r"\{[^{}]*\}|[^{]+|\{"


def render_messages(
    publications: DataFrame, variables: DataFrame, users: DataFrame
) -> DataFrame:
    """Render each publication's ``message``, with an ``outcome`` indicating whether it can be sent.

    The first failed check sets the outcome: ``no_phone``, ``no_text``, then ``empty_value`` if a
    variable with ``check_empty`` set to 1 is null or empty, even if the template does not use it.
    """
    entry = struct(
        isnull("variable_id").alias("unnumbered"),
        "variable_id",
        concat(lit("{"), "variable_name", lit("}")).alias("placeholder"),
        coalesce("variable_value", lit("")).alias("value"),
    )
    variables_by_publication = variables.groupBy("publication_id").agg(
        sort_array(collect_list(entry)).alias("entries"),
        bool_or((col("check_empty") == 1) & _is_blank("variable_value")).alias(
            "lacks_value"
        ),
    )
    outcome = (
        when(_is_blank("phone"), "no_phone")
        .when(_is_blank("message"), "no_text")
        .when(col("lacks_value"), "empty_value")
        .otherwise(READY)
    )
    return (
        publications.join(users.select("user_id", "phone"), "user_id", "left")
        .join(variables_by_publication, "publication_id", "left")
        .withColumn("message", _render_template(col("template"), col("entries")))
        .withColumn("outcome", outcome)
        .select("publication_id", *MESSAGE_COLUMNS)
    )


def _render_template(template: Column, entries: Column) -> Column:
    """Replace each placeholder with its first matching entry's value, leaving other text unchanged.

    The template is tokenized first, so values are never treated as patterns or substituted again.
    """

    def resolve_token(token: Column) -> Column:
        matching_entries = F.filter(
            entries, lambda entry: entry["placeholder"] == token
        )
        return coalesce(get(matching_entries, 0)["value"], token)

    return array_join(
        transform(
            regexp_extract_all(template, lit(_TEMPLATE_TOKEN_PATTERN), 0), resolve_token
        ),
        "",
    )


def _is_blank(column: str) -> Column:
    return coalesce(column, lit("")) == ""
