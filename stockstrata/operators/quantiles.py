"""Exact quantiles of a low-cardinality column, such as a number of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_ranks(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add cumulative and total counts to a histogram, for use by ``percentile`` and ``median``.

    The histogram has one row per group and value. The windows run over distinct values rather
    than observations, so the size of a group doesn't matter. Null values are not ranked.
    """
    frequency = F.when(F.isnotnull(value_col), F.col(count_col))
    window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.withColumns(
        {
            "last_rank": F.sum(frequency).over(window),
            "ranked": F.sum(frequency).over(full_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent``% of observations at or below it."""
    return F.min(
        F.when(F.col("last_rank") * 100 >= F.col("ranked") * percent, F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Aggregate to the median, averaging the two middle observations if the count is even."""
    upper_median = F.min(
        F.when(F.col("last_rank") * 2 > F.col("ranked"), F.col(value_col))
    )
    return (percentile(value_col, 50) + upper_median) / 2
