from datetime import date

from brokerpulse.plans.calendar.context import with_period_context
from tests.support import make_df


def get_period_context(spark, as_of, holidays=()):
    return with_period_context(
        make_df(spark, "as_of date", [(as_of,)]), holidays
    ).first()


def test_day_counts_exclude_holidays(spark):
    row = get_period_context(spark, date(2000, 6, 21), [date(2000, 6, 22)])
    assert (row.business_days_elapsed, row.business_days_left) == (15, 6)
    assert (row.tue_fri_elapsed, row.tue_fri_left) == (12, 5)
    assert (row.sat_mon_elapsed, row.sat_mon_left) == (9, 3)


def test_period_boundaries_at_end_of_january_in_leap_year(spark):
    row = get_period_context(spark, date(2024, 1, 31))
    assert (row.prev_month_start, row.month_start_ly) == (
        date(2023, 12, 1),
        date(2023, 1, 1),
    )
    assert (row.next_month_end_key, row.year_month) == ("20240229", 202401)
    assert (row.business_days_total, row.business_days_left) == (23, 0)
