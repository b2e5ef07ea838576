"""Table and column statistics for Spark's query planner."""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from stockstrata.gold.facts import DEMAND_ACTUAL, PURCHASE_ORDER, RELEASE_EXTERN
from stockstrata.gold.store import open_gold_lake
from stockstrata.operators.combine import literal_rows
from stockstrata.session import default_settings, run_concurrently
from stockstrata.storage.table import Table, get_listing_settings
from stockstrata.storage.warehouse import Warehouse

ANALYZED_FACTS = (DEMAND_ACTUAL, PURCHASE_ORDER, RELEASE_EXTERN)

# Relative standard error for distinct count estimates, slightly below Spark's default.
_ESTIMATE_SETTINGS = {"spark.sql.statistics.ndv.maxError": "0.04"}
_SCHEMA = (
    "table_name string, column_name string, row_count bigint, null_count bigint, "
    "distinct_estimate bigint"
)


def analyze(table: Table) -> list[tuple[str, str, int, int, int]]:
    """Compute catalog statistics for a table and its key columns, and return them."""
    spark = table.spark
    keys = [name for name in table.release().schema.names if name.endswith("_key")]
    if not spark.catalog.tableExists(table.sql_name):
        table.register()
    with default_settings(spark, get_listing_settings(spark) | _ESTIMATE_SETTINGS):
        spark.sql(
            f"ANALYZE TABLE {table.sql_name} COMPUTE STATISTICS FOR COLUMNS {','.join(keys)}"
        )

    def describe(column: str = "") -> dict[str, str]:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table.sql_name} {column}").collect()
        return {row[0]: row[1] for row in rows}

    row_count = int(re.search(r"(\d+) rows", describe()["Statistics"])[1])
    return [
        (
            table.name,
            key,
            row_count,
            int(stats["num_nulls"]),
            int(stats["distinct_count"]),
        )
        for key, stats in zip(keys, map(describe, keys))
    ]


def refresh_statistics(warehouse: Warehouse) -> DataFrame:
    """Analyze the most frequently joined facts and save to the ``statistics`` audit table."""
    tables = [warehouse.gold[fact.name] for fact in ANALYZED_FACTS]
    stats = chain.from_iterable(run_concurrently(warehouse.spark, analyze, tables))
    return warehouse.audit.save(
        "statistics", literal_rows(warehouse.spark, stats, _SCHEMA)
    )


def fact_statistics(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return row, null and approximate distinct counts for the main facts' keys."""
    lake = open_gold_lake(spark, landing_dir, warehouse_dir, ANALYZED_FACTS)
    return refresh_statistics(lake.warehouse)
