"""Routine maintenance of the gold fact tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.gold import facts
from stockstrata.gold.model import Fact
from stockstrata.gold.store import compute_control_totals, open_gold_lake
from stockstrata.lake import Lake
from stockstrata.layout.clustering import PURCHASE_ORDER_KEYS, cluster_table
from stockstrata.layout.files import file_count
from stockstrata.layout.statistics import refresh_statistics
from stockstrata.operators.combine import literal_rows, union_by_name
from stockstrata.session import run_concurrently

# The keys that reports filter each fact by.
CLUSTER_KEYS = {
    facts.DEMAND_ACTUAL: ("product_key", "customer_key"),
    facts.DEMAND_FORECAST: ("product_key", "customer_key"),
    facts.PURCHASE_ORDER: PURCHASE_ORDER_KEYS,
    facts.RELEASE_EXTERN: ("product_key", "location_key", "batch_key"),
    facts.INVENTORY: ("product_key", "location_key"),
}

# Retention period for superseded files, which in-flight queries may still be reading.
RETENTION_HOURS = 168


def optimize(lake: Lake, retention_hours: float = RETENTION_HOURS) -> DataFrame:
    """Compact and cluster the facts in one rewrite, then refresh statistics and expire old files.

    The ``expired_folders`` audit table lists the folders past retention in all layers, and
    whether each was deleted or left for the storage owner to delete.
    """
    warehouse = lake.warehouse

    def optimize_fact(fact: Fact) -> DataFrame:
        table = warehouse.gold[fact.name]
        file_counts = {"files_before": file_count(table)}
        cluster_table(table, CLUSTER_KEYS[fact])
        file_counts["files_after"] = file_count(table)
        count_columns = {
            name: F.lit(count).cast("bigint") for name, count in file_counts.items()
        }
        return compute_control_totals(lake, fact).withColumns(count_columns)

    report_dfs = run_concurrently(lake.spark, optimize_fact, CLUSTER_KEYS)
    refresh_statistics(warehouse)
    expired_folders = [
        (layer.name, table.name, *result)
        for layer in warehouse.layers
        for table in layer.tables()
        for result in table.expire(timedelta(hours=retention_hours)).items()
    ]
    schema = "layer string, table_name string, path string, removed boolean"
    warehouse.audit["expired_folders"].overwrite(
        literal_rows(lake.spark, expired_folders, schema)
    )
    return union_by_name(report_dfs)


def optimize_gold(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    retention_hours: float = RETENTION_HOURS,
) -> DataFrame:
    """Optimize the most queried facts and return their control totals and file counts."""
    lake = open_gold_lake(spark, landing_dir, warehouse_dir, list(CLUSTER_KEYS))
    return optimize(lake, retention_hours)
