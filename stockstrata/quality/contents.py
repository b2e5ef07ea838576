"""Warehouse table inventory, size statistics and grain uniqueness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.measures import any_null, zero_if_null
from stockstrata.gold.dimensions import DIMENSIONS
from stockstrata.gold.facts import FACTS
from stockstrata.gold.store import open_gold_lake
from stockstrata.lake import Lake
from stockstrata.operators.combine import literal_rows, union_by_name
from stockstrata.operators.sizing import repartition_by_size
from stockstrata.session import run_concurrently
from stockstrata.silver.model import SilverTable
from stockstrata.silver.tables import CORE_TABLES
from stockstrata.storage.table import Table

_INVENTORY_SCHEMA = (
    "layer string, table_name string, column_count int, partitioned_by string, "
    "partition_count int, row_count bigint, file_count bigint, size_bytes bigint"
)


def silver_grain(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows and the distinct, duplicate and null grain keys of each core silver table.

    Duplicate keys would fan out fact rows. They are expected only in the forecast snapshots, which
    are not deduplicated.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)

    def count_by_grain(table: SilverTable) -> DataFrame:
        df = repartition_by_size(
            lake.silver(table, *table.grain), *(table.source.series or table.grain)
        )
        counts_df = df.groupBy(*table.grain).count()
        return counts_df.select(
            F.lit(table.name).alias("table_name"),
            "count",
            any_null(table.grain).alias("has_null"),
        )

    stats_df = (
        union_by_name(map(count_by_grain, CORE_TABLES))
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("grain_count"),
            F.count_if(F.col("count") > 1).alias("repeated_grains"),
            F.count_if("has_null").alias("null_grains"),
        )
    )
    tables_df = literal_rows(
        spark, [[table.name] for table in CORE_TABLES], "table_name string"
    )
    return tables_df.join(stats_df, "table_name", "left").fillna(0)


def warehouse_inventory(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List every stored table with its partitioning, row count, file count and size.

    Many small files indicate that a table needs compaction.
    """
    warehouse = open_gold_lake(
        spark, landing_dir, warehouse_dir, [*DIMENSIONS, *FACTS]
    ).warehouse
    layer_by_table = {
        table: layer.name for layer in warehouse.layers for table in layer.tables()
    }

    def compute_table_stats(table: Table) -> DataFrame:
        release = table.release()
        files_df = table.read(release=release).select(
            "_metadata.file_path", "_metadata.file_size"
        )
        return (
            files_df.groupBy(*files_df.columns)
            .count()
            .agg(
                F.lit(layer_by_table[table]).alias("layer"),
                F.lit(table.name).alias("table_name"),
                F.lit(len(release.schema)).alias("column_count"),
                F.lit(release.partition_by).alias("partitioned_by"),
                F.lit(len(release.folders)).alias("partition_count"),
                zero_if_null(F.sum("count")).alias("row_count"),
                F.count("*").alias("file_count"),
                zero_if_null(F.sum("file_size")).alias("size_bytes"),
            )
        )

    empty_df = literal_rows(spark, [], _INVENTORY_SCHEMA)
    return union_by_name(
        [empty_df, *run_concurrently(spark, compute_table_stats, layer_by_table)]
    )
