"""String expressions for labels, names and IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    format_number,
    length,
    lit,
    regexp_replace,
    rtrim,
    sha2,
    substring,
    substring_index,
    upper,
    when,
)

ELLIPSIS = "..."


def normalize_label(label: Column | str) -> Column:
    """Uppercase a label and trim trailing spaces, preserving accents."""
    return upper(rtrim(label))


def first_name(name: Column | str) -> Column:
    """Return the text before the first space, in uppercase."""
    return upper(substring_index(name, " ", 1))


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate text with an ellipsis if it exceeds ``max_length``, ignoring trailing spaces."""
    truncated = concat(substring(text, 1, max_length - len(ELLIPSIS)), lit(ELLIPSIS))
    return when(length(rtrim(text)) > max_length, truncated).otherwise(text)


def format_percent(percentage: Column | str) -> Column:
    """Format a percentage with two decimal places, e.g. ``1,250.00%``."""
    return concat(format_number(percentage, 2), lit("%"))


def deterministic_id(*parts: Column) -> Column:
    """Hash ``parts`` into a UUID-formatted ID that is stable across task retries and reruns."""
    key = array_join(array(*[part.cast("string") for part in parts]), "|", "null")
    digest = sha2(key, 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
