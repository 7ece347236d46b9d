"""Numeric helpers that use null as the only missing value and do not raise under ANSI mode."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    greatest,
    isnotnull,
    lit,
    nanvl,
    sqrt,
    try_divide,
    var_pop,
    when,
)

# Means that match to this many decimal places are treated as equal; later digits depend on summation order.
TIE_DECIMALS = 9
# Computed values whose relative difference is below this tolerance are treated as equal.
RELATIVE_TOLERANCE = 1e-12


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so it doesn't propagate through sums or count as a value."""
    return nanvl(value, lit(None))


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return or_zero(F.sum(value))


def row_sum(columns: Iterable[Column]) -> Column:
    """Compute the row-wise sum of the columns, or null if any is null."""
    return reduce(add, columns)


def row_mean(columns: Sequence[Column | str]) -> Column:
    """Compute the row-wise mean of the non-null columns, or null if all are null."""
    non_null_count = row_sum(isnotnull(value).cast("int") for value in columns)
    return try_divide(row_sum(map(or_zero, columns)), non_null_count)


def round_for_comparison(value: Column | str) -> Column:
    """Round a computed value to remove floating-point noise before ranking or binning."""
    return F.round(value, TIE_DECIMALS)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def has_variance(value: Column | str) -> Column:
    """Check whether the values in a group differ by more than floating-point noise.

    Mathematically equal row means computed from different targets can still differ in the last bit.
    """
    min_value, max_value = F.min(value), F.max(value)
    return max_value - min_value > RELATIVE_TOLERANCE * greatest(
        F.abs(min_value), F.abs(max_value)
    )


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation over a group, or null if either column is constant.

    Both columns must be null in the same rows. Avoids Spark's ``corr``, which raises a division error on constants.
    """
    correlation = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(has_variance(x) & has_variance(y), clamp(correlation, -1.0, 1.0))
