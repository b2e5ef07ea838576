"""Running totals over groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockstrata.functions.measures import zero_if_null


def with_running_total(
    df: DataFrame,
    output_col: str,
    *,
    group: Sequence[str],
    order: Column,
    value: Column,
    bucket: Column,
) -> DataFrame:
    """Add a running total of ``value`` within each group, including the current row.

    Each bucket is summed independently, then offset by the totals of the preceding buckets.
    Only the bucket totals are processed in a single task per group.

    Args:
        df: Rows with non-null group keys. Ties in ``order`` are accumulated row by row.
        output_col: The name of the new column.
        group: The grouping columns.
        order: The sort expression within each group.
        value: The expression to sum.
        bucket: Splits ``order`` into a bounded number of ranges; must be non-decreasing in it.
    """
    keys = [*group, "bucket"]
    bucketed_df = df.withColumn("bucket", bucket)
    offset_window = (
        Window.partitionBy(*group)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = bucketed_df.groupBy(*keys).agg(F.sum(value).alias("part"))
    offsets_df = totals_df.select(
        *keys, zero_if_null(F.sum("part").over(offset_window)).alias("offset")
    )
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("offset") + F.sum(value).over(bucket_window)
    return bucketed_df.join(offsets_df, keys).select(
        *df.columns, running_total.alias(output_col)
    )
