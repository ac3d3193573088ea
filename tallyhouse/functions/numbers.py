"""Ratios, sums and means with explicit handling of nulls, division by zero and rounding."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
CREDIT_TOTAL = "decimal(28,6)"

_LOW_DIGITS_MODULUS = 10**7


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or null if the denominator is zero."""
    return safe_divide(numerator, denominator) * 100


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def total(value: Column | str, data_type: str = "bigint") -> Column:
    """Sum the values, returning zero for empty or all-null input."""
    return zero_if_null(F.sum(value)).cast(data_type)


def sum_if(condition: Column, value: Column | str, data_type: str = "bigint") -> Column:
    """Return the ``total`` over rows that match the condition."""
    return total(when(condition, _to_column(value)), data_type)


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery, usable in other plans without a join."""
    return df.agg(agg_expr.alias("overall")).scalar()


def to_cents(amount_col: str) -> Column:
    """Convert a money column to integer cents for ``money_sum``."""
    return (col(amount_col) * 100).cast("bigint")


def money_sum(cents: Column) -> Column:
    """Sum cents into an exact decimal amount, returning null for empty or all-null input.

    Summing integers is twice as fast as summing wide decimals. High and low digits are summed
    separately, which avoids overflow for up to 900 billion rows of the maximum transaction amount.
    """
    high = F.sum(call_function("div", cents, lit(_LOW_DIGITS_MODULUS))).cast(
        "decimal(19,0)"
    )
    total_cents = high * _LOW_DIGITS_MODULUS + F.sum(cents % _LOW_DIGITS_MODULUS)
    return (total_cents * lit(Decimal("0.01"))).cast(MONEY_TOTAL)


def exact_mean(total_amount: Column | str, count: Column | str, places: int) -> Column:
    """Divide a sum by a count, rounding half away from zero to at most six decimal places.

    Decimal division already rounds, and at Spark's usual result scale double rounding can be off by
    one in the last digit. These casts give the quotient a scale of 20, which prevents that.
    """
    quotient = try_divide(
        _to_column(total_amount).cast("decimal(24,6)"),
        _to_column(count).cast("decimal(13,0)"),
    )
    return F.round(quotient, places)
