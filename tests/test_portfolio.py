from datetime import date
from decimal import Decimal

from pyspark.sql.functions import lit

from brokerpulse.plans.portfolio import scorecard, trends
from tests.support import assert_same_rows, collect_sorted, table

JUNE = date(2025, 6, 1)


def test_scorecard_ratios_and_flags(spark):
    input_columns = ("premium", "budget", "last_year", "cancelled", "policies")
    ratio_columns = ("attainment_pct", "growth_pct", "cancellation_pct", "avg_ticket")
    cases = {
        "shrinking": ((900, 1000, 1200, -45, 4), ("90", "-25", "5", "225", 1, 1)),
        "rounds to target": (
            ("999.50", 1000, "999.90", 0, 3),
            ("100", 0, 0, "333.17", 0, 0),
        ),
        "nothing to divide by": ((500, 0, 0, 0, 0), (0, 0, 0, 0, 1, 0)),
        "unknown premium": ((None, 100, 100, None, None), (0, 0, 0, 0, 1, 0)),
    }
    rows = [
        {
            "root_id": name,
            "ref_month": JUNE,
            **dict(zip(input_columns, values, strict=True)),
        }
        for name, (values, _) in cases.items()
    ]
    scorecard_df = scorecard.build_scorecard(
        table(spark, "portfolio_broker", rows), lit(JUNE)
    )
    assert dict(scorecard_df.dtypes) == scorecard.SCORECARD_COLUMNS
    assert_same_rows(
        collect_sorted(
            scorecard_df, "root_id", *ratio_columns, "below_target", "declining"
        ),
        [(name, *map(Decimal, expected)) for name, (_, expected) in cases.items()],
    )


def test_streak_spans_year_boundary_and_ends_at_missing_month(spark):
    months = [(2024, 11), (2024, 12), (2025, 1), (2025, 3), (2025, 4)]
    rows = [
        {"root_id": "r", "ref_month": date(*month, 1), "budget": 10} for month in months
    ]
    streaks_df = trends.find_below_target_streaks(
        table(spark, "portfolio_broker", rows)
    )
    assert collect_sorted(streaks_df) == [
        ("r", date(2024, 11, 1), date(2025, 1, 1), 3, 30, False)
    ]


def test_trend_skips_months_with_missing_premium(spark):
    premiums = {
        (2024, 6): 100,
        (2024, 7): None,
        (2024, 8): 80,
        (2025, 5): -10,
        (2025, 6): 999,
    }
    rows = [
        {"root_id": "r", "ref_month": date(*month, 1), "premium": premium}
        for month, premium in premiums.items()
    ]
    single_month_row = {"root_id": "s", "ref_month": date(2025, 1, 1), "premium": 1}
    trend_df = trends.fit_premium_trend(
        table(spark, "portfolio_broker", [*rows, single_month_row]), JUNE
    )
    assert collect_sorted(trend_df) == [("r", 3, -10.0, 100.0, -20.0)]
