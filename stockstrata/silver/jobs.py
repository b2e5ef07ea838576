"""Jobs for individual silver tables. Cleansing and aggregation jobs also overwrite the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockstrata.lake import Lake
from stockstrata.silver import tables
from stockstrata.silver.model import SilverTable


def rebuild_table(lake: Lake, table: SilverTable) -> DataFrame:
    """Rebuild a silver table from its raw source, schema included, and return the stored rows."""
    return lake.warehouse.silver.save(table.name, table.build(lake.raw(table.source)))


def mara(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse the material master to one typed row per material."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.MARA)


def marc(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse each material's plant settings: lead times, safety stock and batch management."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.MARC)


def mard(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse current non-batch stock, by material, plant and storage location."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.MARD)


def mchb(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse current batch stock, by material, plant, storage location and batch."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.MCHB)


def mardh(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse the month-end history of non-batch stock."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.MARDH)


def mchbh(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse the month-end history of batch stock."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.MCHBH)


def march_agg(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum the ingested in-transit quantities by material, plant and fiscal period."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.MARCH_AGG)


def mbew(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse current prices and derive the unit cost from the price unit."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.MBEW)


def mbewh(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse the price history, by material, valuation area and fiscal period."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.MBEWH)


def ckmlcr(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse the ingested material ledger, by material, valuation area and period."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.CKMLCR)


def lfa1(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse the ingested supplier master to one row per supplier."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.LFA1)


def ekko(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse the purchase order headers to one typed row per order."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.EKKO)


def ekpo(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse the purchase order items to one typed row per order and item."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.EKPO)


def eket_agg(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate the ingested schedule lines to each item's total quantity and latest due date."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.EKET_AGG)


def ekbe_agg(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate the purchase order history to the delivered quantity of each item."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.EKBE_AGG)


def qals(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse the inspection lots to one typed row per lot."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.QALS)


def qave_agg(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate the ingested usage decisions to each lot's maximum code and latest date."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.QAVE_AGG)


def demand_actual(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse the sales history to one typed row per material, market and month."""
    return rebuild_table(Lake(spark, landing_dir, warehouse_dir), tables.DEMAND_ACTUAL)


def demand_forecast(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse the demand forecast to one typed row per material, market and month."""
    return rebuild_table(
        Lake(spark, landing_dir, warehouse_dir), tables.DEMAND_FORECAST
    )


def demand_forecast_snapshot(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse forecast snapshots and their target and snapshot months, keeping duplicates."""
    return rebuild_table(
        Lake(spark, landing_dir, warehouse_dir), tables.DEMAND_FORECAST_SNAPSHOT
    )


def latest_decision(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest usage decision for each lot, with code and date from the same record."""
    return Lake(spark, landing_dir, warehouse_dir).silver(tables.LATEST_DECISION)


def snapshot_from_wide(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Unpivot the twelve forecast snapshot columns into rows by target and snapshot month."""
    return Lake(spark, landing_dir, warehouse_dir).silver(tables.SNAPSHOT_FROM_WIDE)


def forecast_variance(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the consensus forecast's variance against its last three monthly snapshots."""
    return Lake(spark, landing_dir, warehouse_dir).silver(tables.FORECAST_VARIANCE)
