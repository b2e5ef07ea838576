"""Z-order clustering, so that a filter on any clustering key can skip most files."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.measures import zero_if_null, ratio
from stockstrata.gold.facts import PURCHASE_ORDER
from stockstrata.gold.store import write_missing_tables
from stockstrata.lake import Lake
from stockstrata.layout.files import (
    TARGET_FILE_BYTES,
    file_count,
    get_partition_stats,
    rewrite_partitions,
    row_position_hash,
)
from stockstrata.operators.combine import union_by_name
from stockstrata.operators.keys import KEY_BITS
from stockstrata.operators.lookup import lookup
from stockstrata.operators.running import with_running_total
from stockstrata.storage.table import Table

PURCHASE_ORDER_KEYS = ("product_key", "supplier_key", "location_key")

_Z_ORDER_BITS = 60
_RANK_BUCKET_BITS = 12


def _leading_bits(key: str, n_bits: int) -> Column:
    """Return the high-order bits of a surrogate key. Null and the unknown member sort lowest."""
    return F.shiftright(F.greatest(key, F.lit(0)), KEY_BITS - n_bits)


def z_value(keys: Sequence[str]) -> Column:
    """Compute the Z-order value by interleaving the high-order bits of surrogate keys.

    The keys are uniformly distributed, so no extra pass is needed to find range boundaries.
    """
    bits_per_key = min(_Z_ORDER_BITS // len(keys), KEY_BITS)
    bit_exprs = [
        f"shiftleft(shiftright(greatest({key}, 0L), {KEY_BITS - bits_per_key + bit}) & 1, "
        f"{bit * len(keys) + key_index})"
        for key_index, key in enumerate(reversed(keys))
        for bit in range(bits_per_key)
    ]
    return F.expr(" | ".join(bit_exprs))


def cluster_table(
    table: Table, keys: Sequence[str], target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite every partition of a table in Z-order, in files of about the target size.

    A partition within the target size is written as a single file. Larger ones are
    range-partitioned by Z-value, with hot keys salted so their rows can span multiple files.
    """
    partition_by = table.release().partition_by
    partition_stats = get_partition_stats(table)
    if not partition_stats:
        return
    oversized = [
        value for value, stats in partition_stats.items() if stats.size > target_bytes
    ]
    is_oversized = F.col(partition_by).isin(oversized) | (
        F.isnull(partition_by) & F.lit(None in oversized)
    )
    n_files = ceil(sum(stats.size for stats in partition_stats.values()) / target_bytes)
    n_tasks = max(
        n_files, min(len(partition_stats), table.spark.sparkContext.defaultParallelism)
    )
    df = table.read()
    clustered_df = (
        df.withColumns({"z": z_value(keys), "row_hash": row_position_hash()})
        .repartitionByRange(
            n_tasks, partition_by, F.when(is_oversized, F.struct("z", "row_hash"))
        )
        .sortWithinPartitions(partition_by, "z")
        .select(*df.columns)
    )
    rewrite_partitions(table, clustered_df, partition_stats)


def write_clustered_copy(
    source: Table, target: Table, keys: Sequence[str], files: int
) -> None:
    """Overwrite ``target`` with the rows of ``source``, unpartitioned and in Z-order."""
    df = source.read()
    target.overwrite(
        df.withColumns({"z": z_value(keys), "row_hash": row_position_hash()})
        .repartitionByRange(files, "z", "row_hash")
        .sortWithinPartitions("z")
        .select(*df.columns)
    )


def measure_file_skipping(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measure the average number of files an equality filter on each key can skip.

    A file must be read for every value in its min/max range. Those values are counted as a
    difference of ranks, which avoids a range join between values and files.
    """
    values_df = df.select(F.input_file_name().alias("file"), *keys).unpivot(
        "file", list(keys), "key_column", "key"
    )
    ranks_df = with_running_total(
        values_df.select("key_column", "key").dropna().distinct(),
        "rank",
        group=["key_column"],
        order=F.col("key"),
        value=F.lit(1),
        bucket=_leading_bits("key", _RANK_BUCKET_BITS),
    )
    files_df = values_df.groupBy("key_column", "file").agg(
        F.min("key").alias("least"),
        F.max("key").alias("greatest"),
        F.count("*").alias("rows"),
    )
    for bound in ("least", "greatest"):
        files_df = lookup(
            files_df,
            ranks_df.toDF("key_column", bound, f"{bound}_rank"),
            ["key_column", bound],
        )
    file_reads = F.sum(F.col("greatest_rank") - F.col("least_rank") + 1)
    report_df = files_df.groupBy("key_column").agg(
        F.sum("rows").alias("row_count"),
        zero_if_null(F.max("greatest_rank")).alias("key_values"),
        F.count("*").alias("file_count"),
        (F.count("*") - ratio(file_reads, F.max("greatest_rank"))).alias(
            "mean_files_skipped"
        ),
    )
    return report_df.withColumn(
        "skipped_share", ratio("mean_files_skipped", "file_count")
    )


def cluster_purchase_orders(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write an unpartitioned copy of the order fact, clustered by product, supplier and plant.

    Buyers query a product or supplier across years, where daily partitions allow no pruning.
    ``files`` sets the file count of the copy and defaults to that of the fact. Returns file
    skipping metrics per key for both layouts.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    write_missing_tables(lake, [PURCHASE_ORDER])
    gold = lake.warehouse.gold
    by_date = gold[PURCHASE_ORDER.name]
    clustered = gold[f"{PURCHASE_ORDER.name}_clustered"]
    write_clustered_copy(
        by_date, clustered, PURCHASE_ORDER_KEYS, files or file_count(by_date) or 1
    )
    return union_by_name(
        measure_file_skipping(table.read(), PURCHASE_ORDER_KEYS).select(
            F.lit(layout).alias("layout"), "*"
        )
        for layout, table in (("by_date", by_date), ("clustered", clustered))
    )
