"""Full rebuilds of the silver and gold layers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockstrata.gold.dimensions import DIMENSIONS
from stockstrata.gold.facts import FACTS
from stockstrata.gold.store import compute_control_totals, write_dimensions, write_facts
from stockstrata.lake import Lake
from stockstrata.operators.combine import count_rows, union_by_name
from stockstrata.session import run_concurrently
from stockstrata.settings import REPORTING_DATE
from stockstrata.silver.model import SilverTable
from stockstrata.silver.tables import CORE_TABLES, GOLD_INPUTS, REPORT_TABLES


def store_silver(lake: Lake) -> None:
    """Overwrite the core silver tables and any report tables that already exist."""
    existing_tables = [
        table for table in REPORT_TABLES if lake.warehouse.silver[table.name].exists()
    ]
    _overwrite_silver(lake, [*CORE_TABLES, *existing_tables])


def store_report_tables(lake: Lake) -> None:
    """Write any missing report-only silver tables, so that reports don't need raw data."""
    _overwrite_silver(lake, _find_missing_tables(lake, REPORT_TABLES))


def store_gold(lake: Lake) -> None:
    """Overwrite all dimensions, then all facts, resolving keys against the stored dimensions.

    Most silver tables feed several gold tables, so any missing ones are materialized first.
    """
    _overwrite_silver(lake, _find_missing_tables(lake, GOLD_INPUTS))
    write_dimensions(lake, DIMENSIONS)
    write_facts(lake, FACTS)


def _find_missing_tables(
    lake: Lake, tables: Sequence[SilverTable]
) -> list[SilverTable]:
    return [table for table in tables if not lake.warehouse.silver[table.name].exists()]


def _overwrite_silver(lake: Lake, tables: Sequence[SilverTable]) -> None:
    def overwrite_table(table: SilverTable) -> None:
        lake.warehouse.silver[table.name].overwrite(table.build(lake.raw(table.source)))

    with lake.building():
        run_concurrently(lake.spark, overwrite_table, tables)


def build_silver(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver layer and return the input and output row counts of each core table."""
    lake = Lake(spark, landing_dir, warehouse_dir)
    store_silver(lake)
    raw_counts_df = count_rows(
        {table.name: lake.raw(table.source) for table in CORE_TABLES}
    )
    silver_counts_df = count_rows(
        {table.name: lake.silver(table) for table in CORE_TABLES}
    )
    return raw_counts_df.withColumnRenamed("row_count", "source_rows").join(
        silver_counts_df, "table_name"
    )


def build_gold(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Rebuild the galaxy schema from the silver tables and return each table's control totals."""
    lake = Lake(spark, landing_dir, warehouse_dir, run_date)
    store_gold(lake)
    dim_counts_df = count_rows(
        {dimension.name: lake.dimension(dimension) for dimension in DIMENSIONS}
    )
    return union_by_name(
        [dim_counts_df, *(compute_control_totals(lake, fact) for fact in FACTS)]
    )
