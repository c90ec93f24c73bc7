"""Date keys, labels and day counts, all independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    expr,
    length,
    month,
    timestamp_add,
    trunc,
    try_element_at,
    when,
    year,
)

# Weekday numbers follow Spark's dayofweek: Sunday is 1.
MONDAY_TO_FRIDAY = (2, 3, 4, 5, 6)
TUESDAY_TO_FRIDAY = (3, 4, 5, 6)
SATURDAY_TO_MONDAY = (7, 1, 2)

# Portuguese month abbreviations used in messages.
MONTH_NAMES = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)

_REFERENCE_SATURDAY = date(2000, 1, 1)


def month_of(day: Column | str) -> Column:
    return trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(day) * 12 + month(day)


def year_month(day: Column | str) -> Column:
    """Return the month as a yyyymm integer."""
    return year(day) * 100 + month(day)


def date_key(day: Column | str) -> Column:
    return date_format(day, "yyyyMMdd")


def parse_date_key(key: Column) -> Column:
    """Parse a yyyymmdd key into a date, returning null if it is invalid."""
    digits = key.cast("string")
    iso_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(length(digits) == 8, iso_date.try_cast("date"))


def month_name(day: Column | str) -> Column:
    return try_element_at(expr(f"array{MONTH_NAMES}"), month(day))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None)}'")


def timestamp_at_minute(day: Column, minute: Column) -> Column:
    """Return the timestamp ``minute`` minutes after the start of ``day``."""
    return timestamp_add("MINUTE", minute, day.cast("timestamp_ntz"))


def date_array(days: Collection[date]) -> Column:
    """Return an array literal of dates, which may be empty."""
    return expr(_date_array_sql(days))


def is_business_day(day: str, holidays: Collection[date]) -> Column:
    return expr(_is_business_day_sql(day, holidays))


def next_business_day(day: str, holidays: Collection[date]) -> Column:
    """Return the first business day after the SQL date expression ``day``."""
    # In the worst case all holidays are consecutive, with weekends around and between them.
    lookahead_days = 7 * (len(holidays) // 5 + 1)
    candidates = (
        f"transform(sequence(1, {lookahead_days}), step -> date_add({day}, step))"
    )
    return expr(
        f"filter({candidates}, later -> {_is_business_day_sql('later', holidays)})[0]"
    )


def count_days(
    start: str,
    end: str,
    weekdays: Collection[int] = MONDAY_TO_FRIDAY,
    holidays: Collection[date] = (),
) -> Column:
    """Count the non-holiday ``weekdays`` between two SQL date expressions, inclusive.

    Full weeks are counted by division, so the cost is independent of the length of the range.
    Returns 0 for an empty range and null if either bound is null.
    """
    partial_week_counts = tuple(
        sum(weekday <= days for weekday in weekdays) for days in range(7)
    )

    def count_through(day: str) -> str:
        elapsed = f"datediff({day}, DATE '{_REFERENCE_SATURDAY}')"
        full_week_days = f"floor({elapsed} / 7) * {len(weekdays)}"
        return (
            f"({full_week_days} + get(array{partial_week_counts}, pmod({elapsed}, 7)))"
        )

    weekday_holidays = sorted(
        {day for day in holidays if day.isoweekday() % 7 + 1 in weekdays}
    )
    holiday_count = f"size(filter({_date_array_sql(weekday_holidays)}, off -> off >= {start} AND off <= {end}))"
    count = f"{count_through(end)} - {count_through(f'date_sub({start}, 1)')} - {holiday_count}"
    return expr(f"int(if({end} < {start}, 0, {count}))")


def _is_business_day_sql(day: str, holidays: Collection[date]) -> str:
    is_weekday = f"dayofweek({day}) IN {MONDAY_TO_FRIDAY}"
    return f"{is_weekday} AND NOT array_contains({_date_array_sql(holidays)}, {day})"


def _date_array_sql(days: Collection[date]) -> str:
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return f"cast(array({literals}) AS array<date>)"
