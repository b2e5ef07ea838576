"""Window operations over monthly and daily time series.

All of them expect one row per series and period. Aggregating to that grain first bounds every
window by the number of periods, however many raw rows a series has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockstrata.functions.dates import date_literal, month_index


def monthly_window(series_keys: Sequence[str], month_col: str) -> WindowSpec:
    """Return a window partitioned by series and ordered by calendar month."""
    return Window.partitionBy(*series_keys).orderBy(month_col)


def cumulative_window(series_keys: Sequence[str], month_col: str) -> WindowSpec:
    """Return a window from the start of the series through the current row's month."""
    return monthly_window(series_keys, month_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def year_to_date_window(series_keys: Sequence[str], month_col: str) -> WindowSpec:
    """Return a window from January through the current row's month."""
    year_window = Window.partitionBy(*series_keys, F.year(month_col)).orderBy(month_col)
    return year_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_window(
    series_keys: Sequence[str], month_index_col: str, months: int
) -> WindowSpec:
    """Return a window of ``months`` calendar months (not rows) ending with the current row's month.

    ``month_index_col`` is a column that holds the ``month_index`` of the row's month.
    """
    return monthly_window(series_keys, month_index_col).rangeBetween(
        1 - months, Window.currentRow
    )


def previous_month_value(
    value_col: str, series_keys: Sequence[str], month_col: str
) -> Column:
    """Return the value of the previous calendar month, or null if that month has no row."""
    window = monthly_window(series_keys, month_col)
    is_consecutive = F.lag(month_col).over(window) == F.add_months(month_col, -1)
    return F.when(is_consecutive, F.lag(value_col).over(window))


def forward_fill_months(
    df: DataFrame, series_keys: Sequence[str], month_col: str, until: date
) -> DataFrame:
    """Forward-fill the missing months of each series, through the month of ``until``.

    The input must have no rows after that month. The new column ``is_carried`` flags filled rows.
    """
    end_exclusive = F.add_months(date_literal(until), 1)
    next_month = F.coalesce(
        F.lead(month_col).over(monthly_window(series_keys, month_col)), end_exclusive
    )
    gap_months = month_index("following") - month_index(month_col) - 1
    return (
        df.withColumn("following", next_month)
        .withColumn("age", F.explode(F.sequence(F.lit(0), gap_months)))
        .withColumns(
            {
                month_col: F.add_months(month_col, F.col("age")),
                "is_carried": F.col("age") > 0,
            }
        )
        .drop("following", "age")
    )


def join_as_of(dates_df: DataFrame, history_df: DataFrame, value_col: str) -> DataFrame:
    """Join each distinct row of ``dates_df`` to its series' latest value on or before that date.

    The last column of ``dates_df`` is the date, and the others are the series keys. ``history_df``
    has those columns too. The inputs are unioned and sorted once, which avoids a range join that
    would pair each date with all earlier ones.
    """
    *series_keys, date_col = dates_df.columns
    requested_df = dates_df.dropna().distinct().withColumn("is_asked", F.lit(True))
    timeline_df = requested_df.unionByName(
        history_df.dropna(), allowMissingColumns=True
    )
    window = Window.partitionBy(*series_keys).orderBy(date_col, "is_asked")
    latest_value = F.last(value_col, ignorenulls=True).over(window)
    return (
        timeline_df.withColumn(value_col, latest_value)
        .where("is_asked")
        .drop("is_asked")
    )
