"""Numeric column expressions with the null handling, zero handling and rounding shared by all reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.schemas import MONEY_TYPE


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(value) if isinstance(value, str) else value


def line_revenue(price_col: str = "unit_price") -> Column:
    """Return the exact revenue of an invoice line, or null if the quantity or price is null."""
    return F.col("quantity") * F.col(price_col)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def money_total(value: Column | str) -> Column:
    """Sum a monetary amount exactly. Decimal arithmetic makes the result independent of aggregation order."""
    return total(value).cast(MONEY_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent_of(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return ratio(numerator, denominator) * 100


def percent_change(
    current: Column | str, previous: Column, scale: int | None = None
) -> Column:
    """Return the percentage change as a double, or exactly rounded to ``scale`` decimals. Null if ``previous`` is 0."""
    change = as_column(current) - previous
    return (
        percent_of(change, previous)
        if scale is None
        else divide_half_even(change * 100, previous, scale)
    )


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the exact quotient truncated towards zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def divide_half_even(
    dividend: Column | str, divisor: Column | str, scale: int = 0
) -> Column:
    """Divide integers or decimals exactly and round half to even, returning null if the divisor is 0.

    Rounding the result of an ordinary division causes double rounding, which can turn a near-tie into a tie,
    so the rounding direction is determined from the remainder instead.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    scaled_dividend = F.abs(dividend) * 10**scale
    abs_divisor = F.abs(divisor)
    quotient = integer_divide(scaled_dividend, abs_divisor)
    twice_remainder = scaled_dividend % abs_divisor * 2
    rounds_up = (twice_remainder > abs_divisor) | (
        (twice_remainder == abs_divisor) & (quotient % 2 == 1)
    )
    rounded = (quotient + rounds_up.cast("long")) * F.when(
        (dividend < 0) == (divisor < 0), 1
    ).otherwise(-1)
    return F.when(
        divisor != 0, rounded * F.lit(Decimal(1).scaleb(-scale)) if scale else rounded
    )


def round_half_even(value: Column | str, scale: int = 0) -> Column:
    """Round half to even."""
    return F.bround(value, scale)


def floor_at_zero(value: Column | str) -> Column:
    """Clamp negative values to 0, preserving nulls."""
    value = as_column(value)
    return F.when(value < 0, 0).otherwise(value)


def array_sum(values: Column | str) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def sorted_median(values: Column | str) -> Column:
    """Return the median of a sorted array, averaging the middle two values for even sizes. Null if it is empty."""
    size = F.size(values)
    lower, upper = (
        F.get(values, (position / 2).cast("int")) for position in (size - 1, size)
    )
    return (lower.cast("double") + upper) / 2
