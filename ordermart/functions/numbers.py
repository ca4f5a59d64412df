"""Arithmetic and aggregate expressions with consistent null handling across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if all values are null."""
    return coalesce_zero(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, since decimal division loses precision. Return null on division by 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def exact_mean(value: Column | str) -> Column:
    """Aggregate function: average decimals using their exact sum; ``avg`` keeps only six places."""
    return safe_divide(F.sum(value), F.count(value))


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", numerator, F.lit(denominator))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation of two columns with no nulls.

    Returns null if either has zero variance, where ``corr`` raises a division error in ANSI mode.
    """
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
