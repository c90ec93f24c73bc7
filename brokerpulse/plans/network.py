"""Broker network constants and helpers shared across subject areas."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from brokerpulse.functions.text import normalize_label

# The normalized motor line label, the ratings that count as good, and the advisor role code.
MOTOR = "AUTOMOVEL"
GOOD_RATINGS = ("A", "AB", "B", "C+")
ADVISOR_ROLE = 2

# A quote row is late if it arrives more than this many days after it was issued.
LATE_AFTER_DAYS = 7

SALES_KEY = ("broker_id", "line", "sector")


def folded(fact: DataFrame) -> DataFrame:
    """Normalize the ``line`` and ``sector`` labels of a motor fact table."""
    return fact.withColumns(
        {"line": normalize_label("line"), "sector": normalize_label("sector")}
    )


def filter_motor_budget(budget: DataFrame) -> DataFrame:
    """Return the motor budget rows, with ``unit`` renamed to ``line``."""
    return motor_only(budget.withColumnRenamed("unit", "line"))


def motor_only(fact: DataFrame) -> DataFrame:
    return folded(fact).filter(col("line") == MOTOR)


def month_range_predicate(start: date, end: date) -> str:
    """Build a SQL predicate for ``ref_month`` between ``start`` and ``end``, inclusive."""
    return f"ref_month BETWEEN DATE '{start}' AND DATE '{end}'"


def get_current_brokers(hierarchy: DataFrame, *attributes: Column | str) -> DataFrame:
    """Return one row per broker, dropping exact duplicates to prevent fan-out in fact joins."""
    return hierarchy.select("broker_id", *attributes).distinct()


def is_well_rated() -> Column:
    return normalize_label("rating").isin(*GOOD_RATINGS)


def filter_active_users(users: DataFrame) -> DataFrame:
    return users.filter("active = 1")


def get_active_advisors(users: DataFrame) -> DataFrame:
    """Return active advisor accounts with their ``advisor_id``. An advisor may have several."""
    advisors = filter_active_users(users).filter(col("role_code") == ADVISOR_ROLE)
    return advisors.withColumnRenamed("tax_id", "advisor_id")
