import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import coalesce, col, lit

from brokerpulse.functions import dates, months, numbers, text
from tests.support import make_df, collect_sorted


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


def evaluate_expression(spark, data_type, values, expression) -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expression).collect())


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_rounded_quotient_avoids_double_rounding(spark, places):
    rng = random.Random(places)
    pairs = []
    for digits in (3, 8, 13, 17):
        for _ in range(50):
            # Cover rounding ties and one cent on either side, including beyond the bigint range.
            unit = rng.randrange(1, max(2, 10 ** (digits - places - 3)))
            tie_numerator = unit * (2 * rng.randrange(-99, 99) + 1)
            divisor = rng.choice([-2, 2]) * unit * 10**places
            pairs += [
                (Decimal(tie_numerator + offset) / 100, Decimal(divisor) / 100)
                for offset in (-1, 0, 1)
            ]
    df = make_df(spark, "n decimal(18,2), d decimal(18,2)", pairs)
    for n, d, actual in df.select(
        "*", numbers.rounded_quotient("n", "d", places)
    ).collect():
        assert actual == round_half_away_from_zero(Fraction(n) / Fraction(d), places)


def test_ratio_functions_handle_zero_null_and_negative_divisors(spark):
    df = make_df(
        spark, "n bigint, d bigint", [(7, 0), (7, None), (None, 2), (7, -2), (-7, 2)]
    )
    ratios_df = df.select(
        "*",
        numbers.rounded_quotient("n", "d", 0),
        numbers.ratio_or_zero("n", "d", 0),
        numbers.ratio_if_positive("n", "d", 0),
        numbers.truncated_quotient("n", "d"),
    )
    assert collect_sorted(ratios_df) == [
        (None, 2, None, 0, None, None),
        (-7, 2, -4, -4, -4, -3),
        (7, None, None, 0, 0, None),
        (7, -2, -4, -4, 0, -3),
        (7, 0, None, 0, 0, None),
    ]


def test_money_sums_are_exact_up_to_max_decimal_value(spark):
    amounts = [(1, "9999999999999999.98"), (1, "0.01"), (2, None)]
    grouped = make_df(spark, "key int, amount decimal(18,2)", amounts).groupBy("key")
    max_amount = Decimal("9999999999999999.99")
    sums_df = grouped.agg(*numbers.sums({"amount": numbers.MONEY}))
    assert collect_sorted(sums_df) == [(1, max_amount), (2, None)]
    assert collect_sorted(grouped.agg(*numbers.sum_measures(amount=numbers.MONEY))) == [
        (1, max_amount),
        (2, 0),
    ]


@pytest.mark.parametrize(
    "weekdays",
    [dates.MONDAY_TO_FRIDAY, dates.TUESDAY_TO_FRIDAY, dates.SATURDAY_TO_MONDAY],
)
def test_count_days_matches_brute_force_count(spark, weekdays):
    rng = random.Random(1)
    days = [date(1999, 10, 1) + timedelta(days=offset) for offset in range(500)]
    holidays = rng.choices(days, k=60)
    date_ranges = [(rng.choice(days), rng.choice(days)) for _ in range(300)] + [
        (days[0], days[0])
    ]
    df = make_df(
        spark, "first date, last date", [*date_ranges, (None, days[0]), (days[0], None)]
    )
    counts_df = df.select("*", dates.count_days("first", "last", weekdays, holidays))
    eligible_days = [
        day
        for day in days
        if day.isoweekday() % 7 + 1 in weekdays and day not in holidays
    ]
    for start, end, actual in counts_df.collect():
        assert actual == (
            start and end and sum(start <= day <= end for day in eligible_days)
        )


def test_parse_date_key_returns_null_for_invalid_dates(spark):
    expected = {
        20240229: date(2024, 2, 29),
        20250229: None,
        20251301: None,
        2025061: None,
        0: None,
    }
    assert (
        evaluate_expression(spark, "int", expected, dates.parse_date_key(col("value")))
        == expected
    )


def test_month_name_propagates_null_so_default_can_apply(spark):
    expected = {date(2025, 4, 30): "abr", date(2025, 12, 1): "dez", None: "?"}
    month_name_expr = coalesce(dates.month_name("value"), lit("?"))
    assert evaluate_expression(spark, "date", expected, month_name_expr) == expected


def test_timestamp_at_minute_ignores_daylight_saving(spark):
    dst_start = lit(date(2025, 3, 9))
    expected = {
        150: datetime(2025, 3, 9, 2, 30),
        1500: datetime(2025, 3, 10, 1),
        None: None,
    }
    timestamp_expr = dates.timestamp_at_minute(dst_start, col("value"))
    assert evaluate_expression(spark, "int", expected, timestamp_expr) == expected


def test_month_arithmetic_handles_year_boundaries():
    assert months.month_start(date(2025, 1, 31), -13) == date(2023, 12, 1)
    assert months.snapshot_key(date(2024, 2, 3)) == 20240229
    month_starts = months.month_range(date(2024, 12, 31), date(2025, 1, 1))
    assert month_starts == [date(2024, 12, 1), date(2025, 1, 1)]


def test_first_name_returns_uppercased_first_token(spark):
    # All names are synthetic.
    expected = {
        "Ana Maria Souza": "ANA",
        "joão": "JOÃO",
        " Ana": "",
        "": "",
        None: None,
    }
    assert (
        evaluate_expression(spark, "string", expected, text.first_name("value"))
        == expected
    )


def test_truncate_text_counts_code_points_and_ignores_trailing_spaces(spark):
    expected = {
        "x" * 20: "x" * 20,
        "x" * 20 + "  ": "x" * 20 + "  ",
        "x" * 21: "x" * 17 + "...",
        "🚗" * 21: "🚗" * 17 + "...",
        None: None,
    }
    assert (
        evaluate_expression(
            spark, "string", expected, text.truncate_text(col("value"), 20)
        )
        == expected
    )


def test_percentages_have_thousands_separators(spark):
    expected = {
        Decimal("1250"): "1,250.00%",
        Decimal(0): "0.00%",
        Decimal("33.33"): "33.33%",
    }
    assert (
        evaluate_expression(
            spark, "decimal(18,2)", expected, text.format_percent("value")
        )
        == expected
    )
