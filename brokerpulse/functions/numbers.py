"""Typed sums and exactly rounded ratios. String operands are SQL expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, greatest, lit, log1p

MONEY = "decimal(18,2)"
COUNT = "bigint"


def to_units(value: str, dtype: str) -> str:
    """Return SQL that converts money to integer cents for summing; other types are unchanged.

    Spark sums decimals as big numbers, several times slower than integers. A bigint of cents
    can hold any total that fits the money type.
    """
    return f"bigint(({value}) * 100)" if dtype == MONEY else value


def from_units(total: str, dtype: str) -> str:
    """Return SQL that converts a sum of ``to_units`` values back to ``dtype``."""
    return f"cast({total}{' * 0.01' if dtype == MONEY else ''} AS {dtype})"


def sums(measures: Mapping[str, str]) -> list[Column]:
    """Sum each measure, preserving its name and type; null if it has no values."""
    return [
        expr(f"{from_units(f'sum({to_units(name, dtype)})', dtype)} AS {name}")
        for name, dtype in measures.items()
    ]


def sum_measures(**measures: str) -> list[Column]:
    """Sum each measure, preserving its name and type; 0 if it has no values."""
    return [
        expr(f"{_total(name, dtype)} AS {name}") for name, dtype in measures.items()
    ]


def sum_where(condition: str, value: str, dtype: str) -> Column:
    """Sum ``value`` over the rows matching ``condition``; 0 if there are no values."""
    return expr(_total(f"if({condition}, {value}, NULL)", dtype))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def clamped_log1p(value: Column | str) -> Column:
    """Return ``ln(1 + value)``, treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)))


def truncated_quotient(numerator: str, denominator: str) -> Column:
    """Return the exact quotient truncated toward zero, or null if the denominator is 0."""
    return expr(f"if(({denominator}) = 0, NULL, ({numerator}) div ({denominator}))")


def rounded_quotient(numerator: str, denominator: str, scale: int) -> Column:
    """Return the exact quotient rounded once, half away from zero; null if the denominator is 0.

    Operands must be integers or decimals with a scale of at most four.
    """
    return expr(_rounded_quotient_sql(numerator, denominator, scale))


def ratio_or_zero(numerator: str, denominator: str, scale: int) -> Column:
    """Return the rounded quotient, or 0 if the denominator is 0 or either operand is null."""
    return expr(f"coalesce({_rounded_quotient_sql(numerator, denominator, scale)}, 0)")


def ratio_if_positive(numerator: str, denominator: str, scale: int) -> Column:
    """Return the rounded quotient if the denominator is positive, otherwise 0."""
    return expr(
        f"if(({denominator}) > 0, {_rounded_quotient_sql(numerator, denominator, scale)}, 0)"
    )


def _total(value: str, dtype: str) -> str:
    return from_units(f"coalesce(sum({to_units(value, dtype)}), 0)", dtype)


def _rounded_quotient_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL that truncates the quotient at one extra decimal place, then rounds it.

    Truncation does not affect the rounded result. Plain decimal division would round twice,
    because Spark first rounds to its own result scale. Operands that fit are divided as bigints,
    which is ten times faster.
    """
    dividend = f"({numerator}) * {10 ** (scale + 5)}BD"
    divisor = f"({denominator}) * 10000BD"
    bigint_quotient = (
        f"try_cast({dividend} AS bigint) div try_cast({divisor} AS bigint)"
    )
    quotient = f"if(({denominator}) = 0, NULL, coalesce({bigint_quotient}, ({dividend}) div ({divisor})))"
    return f"cast({quotient} * 1E-{scale + 1}BD AS decimal(18,{scale}))"
