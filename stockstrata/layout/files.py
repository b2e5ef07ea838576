"""Data file statistics and safe partition rewrites."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstrata.session import default_settings
from stockstrata.storage.table import Partition, Table, get_listing_settings

TARGET_FILE_BYTES = 128 * 1024 * 1024


class PartitionStats(NamedTuple):
    """File count and total size in bytes of a partition."""

    files: int
    size: int


class RowCountMismatchError(RuntimeError):
    """A rewrite was not published because its row count or partitions didn't match the original."""


def get_partition_stats(table: Table) -> dict[Partition, PartitionStats]:
    """Return each partition's live file count and size in bytes, using only a file listing."""
    release = table.release()
    if not release.folders:
        return {}
    with default_settings(table.spark, get_listing_settings(table.spark)):
        reader = table.spark.read.format("binaryFile").option(
            "basePath", str(table.path)
        )
        files_df = reader.load(
            [str(table.path / folder) for folder in release.folders.values()]
        )
    partition = F.col(release.partition_by) if release.partition_by else F.lit(None)
    stats = (
        files_df.groupBy(partition.cast("int"))
        .agg(F.count("*"), F.sum("length"))
        .collect()
    )
    return {value: PartitionStats(count, size) for value, count, size in stats}


def file_count(table: Table) -> int:
    """Return the number of live data files."""
    return sum(stats.files for stats in get_partition_stats(table).values())


def row_position_hash() -> Column:
    """Hash a row's file path and index, which separates duplicates and is stable across retries."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def rewrite_partitions(
    table: Table, df: DataFrame, partitions: Collection[Partition]
) -> None:
    """Overwrite the given partitions with ``df``, which holds the same rows in a new layout.

    The staged row count is validated before publishing. The old files stay live until then, so a
    failure at any point cannot lose or duplicate rows.
    """
    live = table.release()
    staged = table.stage(df, live.partition_by)
    expected = table.read(partitions, live).count()
    actual = table.read(release=staged).count()
    if expected != actual or staged.folders.keys() != set(partitions):
        raise RowCountMismatchError(
            f"a rewrite of {table.sql_name} has {actual} rows, not {expected}"
        )
    table.publish_partitions(staged)
