"""Exact fraction arithmetic and rounding that are deterministic regardless of partitioning."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName, as_column

# Decimal places used to rank scores; anything smaller is floating-point noise.
SCORE_DECIMALS = 12
# Decimal places used to compare means with thresholds.
MEAN_DECIMALS = 9

Share = Fraction | float | str


def to_fraction(share: Share) -> Fraction:
    """Convert a share via its string form, so that 0.07 is 7/100 rather than the nearest double."""
    return Fraction(str(share))


def is_finite(column: ColumnOrName) -> Column:
    """Check that a value is not null, NaN or infinite; supports predicate pushdown."""
    value = as_column(column)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinity with null. Spark would otherwise treat NaN as the largest value."""
    return F.when(is_finite(column), as_column(column))


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more expressions."""
    return reduce(operator.add, terms)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform integer division, avoiding the implicit cast to double that `/` applies."""
    return F.call_function("div", numerator, F.lit(denominator))


def bit_mask(position: ColumnOrName) -> Column:
    """Return a long with only the bit at `position` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Return the exact ratio of two counts, rounded half to even."""
    scale = 10**decimals
    divisor = as_column(denominator).cast("long")
    offset_numerator = as_column(numerator).cast("long") * (2 * scale) + divisor
    is_odd_tie = offset_numerator % (divisor * 4) == divisor * 2
    return (
        integer_divide(offset_numerator, divisor * 2) - is_odd_tie.cast("int")
    ) / scale


def rate(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return count / total, rounded to three decimal places for reporting."""
    return rounded_ratio(count, total, 3)


def percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return count / total as a percentage, rounded to one decimal place for reporting."""
    return rounded_ratio(as_column(count).cast("long") * 100, total, 1)


def rounded_mean(mean: ColumnOrName, decimals: int = 2) -> Column:
    """Round half to even, after removing the summation error that would hide an exact tie."""
    return F.bround(F.round(mean, MEAN_DECIMALS), decimals)


def snap_to_zero(
    column: ColumnOrName, tolerance: float = 10.0**-SCORE_DECIMALS
) -> Column:
    """Replace values smaller in magnitude than `tolerance` with 0 to remove rounding error."""
    value = as_column(column)
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def wide(count: ColumnOrName) -> Column:
    """Cast a count to decimal so that multiplying it by another count cannot overflow."""
    return as_column(count).cast("decimal(18,0)")


def ratio_at_least(
    count: ColumnOrName, total: ColumnOrName, threshold: Share
) -> Column:
    """Check whether count / total is at least the threshold, comparing exact fractions."""
    min_ratio = to_fraction(threshold)
    return wide(count) * min_ratio.denominator >= wide(total) * min_ratio.numerator


def fraction_sort_key(numerator: ColumnOrName, *factors: ColumnOrName) -> Column:
    """Build an exact sort key for `numerator` divided by the product of one or two counts.

    Distinct fractions can round to the same double once counts reach the millions. The key holds
    four words of long division, enough digits to distinguish any ratios of counts below 1e12.
    """
    if len(factors) == 1:
        remainder = as_column(numerator).cast("long")
        denominator = as_column(*factors)
        base = 10**6
    else:
        remainder = wide(numerator)
        denominator = operator.mul(*map(wide, factors))
        base = 10**12
    quotient_words = []
    for _ in range(4):
        quotient_words.append(integer_divide(remainder * base, denominator))
        remainder = remainder * base % denominator
    return F.array(*quotient_words)


def stable_sum(term: Column) -> Column:
    """Sum doubles in fixed point so that the result does not depend on row order.

    The sum must stay below 1e6. Each term is split into two integers, which keeps its
    error below 1e-21 while the aggregation runs on plain longs.
    """
    high_scale, low_scale = 2.0**42, 2.0**28
    scaled = term * high_scale
    high_part = F.rint(scaled)
    low_part = F.rint((scaled - high_part) * low_scale)
    return (
        F.sum(high_part.cast("long")) + F.sum(low_part.cast("long")) / low_scale
    ) / high_scale


def binary_unit(column: ColumnOrName) -> Column:
    """Return a power of two that divides a finite double exactly, with a quotient below 2 ** 56."""
    exponent = F.zeroifnull(F.floor(F.log2(F.abs(column))))
    return F.pow(2.0, F.greatest(exponent - 54, F.lit(-1074)))


def digamma(column: ColumnOrName) -> Column:
    """Approximate the digamma function of a positive number to about nine decimal places.

    Six recurrence steps shift the argument into the range where the asymptotic series is accurate.
    """
    steps = 6
    value = as_column(column).cast("double")
    shifted = value + steps
    inverse_square = 1 / (shifted * shifted)
    series = inverse_square * (
        1 / 12 - inverse_square * (1 / 120 - inverse_square / 252)
    )
    return (
        F.log(shifted)
        - 0.5 / shifted
        - series
        - sum_columns(1 / (value + step) for step in range(steps))
    )
