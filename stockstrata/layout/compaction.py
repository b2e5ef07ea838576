"""Compaction of the small files produced by frequent loads."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.lake import Lake
from stockstrata.layout.files import (
    TARGET_FILE_BYTES,
    get_partition_stats,
    rewrite_partitions,
    row_position_hash,
)
from stockstrata.operators.combine import literal_rows, union_by_name
from stockstrata.operators.lookup import lookup
from stockstrata.session import run_concurrently
from stockstrata.storage.catalog import quoted
from stockstrata.storage.table import Partition, Table

_REPORT_SCHEMA = (
    "table_name string, partition int, files_before bigint, files_after bigint"
)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact only the partitions that have more files than their size requires.

    Returns ``files_before`` and ``files_after`` for every partition.
    """
    partition_by = table.release().partition_by
    if partition_by is None:
        raise ValueError(f"{table.sql_name} is not partitioned")
    stats_before = get_partition_stats(table)
    target_files = {
        value: ceil(stats.size / target_bytes) for value, stats in stats_before.items()
    }
    plan = {
        value: count
        for value, count in target_files.items()
        if count < stats_before[value].files
    }
    if plan:
        rewrite_partitions(
            table, repartition_by_plan(table.read(plan), partition_by, plan), plan
        )
    stats_after = get_partition_stats(table)
    return literal_rows(
        table.spark,
        [
            (value, stats_before[value].files, stats_after[value].files)
            for value in stats_before
        ],
        f"{partition_by} int, files_before bigint, files_after bigint",
    )


def repartition_by_plan(
    df: DataFrame, column: str, plan: Mapping[Partition, int]
) -> DataFrame:
    """Distribute each partition's file-backed rows evenly over its task count in ``plan``."""
    task_ranges_df = literal_rows(
        df.sparkSession,
        zip(plan, accumulate(plan.values(), initial=0), plan.values()),
        f"{column} int, first_task int, task_count int",
    )
    salted_df = df.withColumn("row_hash", row_position_hash())
    task_id = F.col("first_task") + F.pmod("row_hash", "task_count").cast("int")
    return (
        lookup(salted_df, task_ranges_df, [column], null_matches=True)
        .repartitionById(sum(plan.values()) or 1, task_id)
        .select(*map(quoted, df.columns))
    )


def compact_warehouse(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact every partitioned table in a warehouse and return file counts per partition."""
    layers = Lake(spark, landing_dir, warehouse_dir).warehouse.layers
    tables = [
        table
        for layer in layers
        for table in layer.tables()
        if table.release().partition_by
    ]

    def compact_table(table: Table) -> DataFrame:
        report_df = compact(table, target_bytes).toDF(
            "partition", "files_before", "files_after"
        )
        return report_df.withColumn(
            "table_name", F.lit(f"{table.namespace}.{table.name}")
        )

    empty_df = literal_rows(spark, [], _REPORT_SCHEMA)
    return union_by_name([empty_df, *run_concurrently(spark, compact_table, tables)])
