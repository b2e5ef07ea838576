"""Report measures: exact decimal totals and ratios that return null on division by zero."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def any_null(columns: Iterable[Column | str]) -> Column:
    """Check whether any of the columns is null."""
    return reduce(operator.or_, map(F.isnull, columns))


def to_report_decimal(value: Column | str, scale: int = 4) -> Column:
    """Cast a value to the decimal type used in reports, replacing null with 0."""
    return zero_if_null(value).cast(f"decimal(38,{scale})")


def total(value: Column | str, scale: int = 4) -> Column:
    """Return the exact sum of a column, or 0 if the group has no non-null values."""
    return to_report_decimal(F.sum(value), scale)


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null on division by zero."""
    return F.try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def absolute_error(actual: Column | str, forecast: Column | str) -> Column:
    """Return the absolute difference between actual and forecast values."""
    return F.abs(_to_column(actual) - _to_column(forecast))


def weighted_accuracy(actual: Column | str, abs_error: Column | str) -> Column:
    """Return 1 - abs_error / actual, where ``abs_error`` is the sum of absolute errors."""
    return 1 - ratio(abs_error, actual)


def accuracy(actual: Column | str, forecast: Column | str) -> Column:
    """Return forecast accuracy on totals, 1 - |actual - forecast| / actual, unclamped."""
    return weighted_accuracy(actual, absolute_error(actual, forecast))
