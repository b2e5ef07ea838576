"""Partition sizing based on input size, so that more data means more tasks, not larger ones.

An extract row takes five to ten bytes in Parquet, but around a hundred in a sort or a hash
table. Spark's default split of 128 MB would therefore expand to gigabytes in memory.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession

from stockstrata.session import default_settings

# Target input size per post-shuffle task, in on-disk bytes.
TASK_BYTES = 4 << 20
# On-disk bytes per input split in a build, small enough to sort without spilling.
SPLIT_BYTES = 16 << 20
# Target size when AQE coalesces a build's shuffle partitions. The default of 64 MB holds
# millions of rows, which spill once in the join's sort and again in the write's sort.
MERGED_BYTES = 8 << 20

_UNKNOWN_SIZE = 2**63 - 1


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, from Spark's plan statistics."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def is_large(*rows: DataFrame) -> bool:
    """Return whether the DataFrames' combined input size exceeds one input split."""
    return sum(map(input_bytes, rows)) > SPLIT_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame's input size is within the session's broadcast join threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return input_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def task_count(rows: DataFrame) -> int:
    """Return the number of shuffle partitions to use for a DataFrame, at least one per core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, -(-input_bytes(rows) // TASK_BYTES))


def repartition_by_size(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Shuffle rows into partitions of bounded size before grouping by a nearly unique key.

    Otherwise Spark would partially aggregate each whole split in memory, removing almost no rows.
    """
    return rows.repartition(task_count(rows), *keys)


def tune_for_input_size(
    spark: SparkSession, stored_bytes: int
) -> AbstractContextManager[None]:
    """Tune splits, shuffles and compression for a large input, without overriding user settings."""
    if stored_bytes <= SPLIT_BYTES:
        return nullcontext()
    num_partitions = max(
        stored_bytes // TASK_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.files.openCostInBytes": str(SPLIT_BYTES // 64),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(MERGED_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(
            2 * MERGED_BYTES
        ),
        "spark.sql.parquet.compression.codec": "zstd",
    }
    return default_settings(spark, settings)
