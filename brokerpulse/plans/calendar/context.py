"""Calendar columns derived from a report's as-of date, for any table of dates."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, last_day, trunc

from brokerpulse.functions.dates import (
    MONDAY_TO_FRIDAY,
    SATURDAY_TO_MONDAY,
    TUESDAY_TO_FRIDAY,
    count_days,
    date_key,
    month_of,
    year_month,
)


def with_period_context(dates_df: DataFrame, holidays: Collection[date]) -> DataFrame:
    """Add all period boundaries, date keys and day counts for the ``as_of`` column."""
    return dates_df.withColumns(
        period_anchors("as_of")
        | business_days("as_of", holidays)
        | count_tuesdays_to_fridays("as_of", holidays)
        | count_saturdays_to_mondays("as_of")
    )


def period_anchors(date_col: str) -> dict[str, Column]:
    """Return period boundaries relative to ``date_col``, along with their date keys."""
    start = month_of(date_col)
    end = last_day(date_col)
    next_end = last_day(add_months(date_col, 1))
    return {
        "month_start": start,
        "month_end": end,
        "year_start": trunc(date_col, "year"),
        "prev_month_start": add_months(start, -1),
        "month_start_ly": add_months(start, -12),
        "next_month_end": next_end,
        "month_start_key": date_key(start),
        "month_end_key": date_key(end),
        "next_month_end_key": date_key(next_end),
        "year_month": year_month(date_col),
    }


def business_days(date_col: str, holidays: Collection[date]) -> dict[str, Column]:
    """Count the month's elapsed (including ``date_col``), remaining and total business days."""
    elapsed, remaining = _count_elapsed_and_remaining_days(
        date_col, MONDAY_TO_FRIDAY, holidays
    )
    return {
        "business_days_elapsed": elapsed,
        "business_days_left": remaining,
        "business_days_total": elapsed + remaining,
    }


def count_tuesdays_to_fridays(
    date_col: str, holidays: Collection[date]
) -> dict[str, Column]:
    """Count the month's elapsed (including ``date_col``) and remaining non-Monday business days."""
    elapsed, remaining = _count_elapsed_and_remaining_days(
        date_col, TUESDAY_TO_FRIDAY, holidays
    )
    return {"tue_fri_elapsed": elapsed, "tue_fri_left": remaining}


def count_saturdays_to_mondays(date_col: str) -> dict[str, Column]:
    """Count the month's elapsed and remaining Saturdays, Sundays and Mondays.

    Both ranges include ``date_col``.
    """
    return {
        "sat_mon_elapsed": count_days(
            f"trunc({date_col}, 'month')", date_col, SATURDAY_TO_MONDAY
        ),
        "sat_mon_left": count_days(
            date_col, f"last_day({date_col})", SATURDAY_TO_MONDAY
        ),
    }


def _count_elapsed_and_remaining_days(
    date_col: str, weekdays: Collection[int], holidays: Collection[date]
) -> tuple[Column, Column]:
    return (
        count_days(f"trunc({date_col}, 'month')", date_col, weekdays, holidays),
        count_days(
            f"date_add({date_col}, 1)", f"last_day({date_col})", weekdays, holidays
        ),
    )
