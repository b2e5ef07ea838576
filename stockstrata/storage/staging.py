"""Staging of intermediate results on shared storage, where they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stockstrata.session import get_shared_folder
from stockstrata.storage.paths import ManagedFolder, SharedPath


def new_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a unique scratch folder that is accessible from every cluster node."""
    return ManagedFolder(SharedPath(spark, get_shared_folder(spark)), f"{prefix}_")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows as Parquet, for a result that reuses them and outlives its job."""
    folder = str(new_scratch_folder(rows.sparkSession, "kept"))
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows as Parquet for reuse in a ``with`` block, and delete the files on exit."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "staged")
    try:
        rows.write.parquet(str(folder))
        yield spark.read.schema(rows.schema).parquet(str(folder))
    finally:
        folder.remove()
