"""Jobs that each overwrite one gold table and return its contents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockstrata.gold import dimensions, facts
from stockstrata.gold.store import rebuild_dimension, rebuild_fact
from stockstrata.lake import Lake
from stockstrata.settings import REPORTING_DATE


def dim_date(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the date dimension, one row per day."""
    return rebuild_dimension(Lake(spark, landing_dir, warehouse_dir), dimensions.DATE)


def dim_product(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Build the product dimension from the material master, effective from the run date."""
    return rebuild_dimension(
        Lake(spark, landing_dir, warehouse_dir, run_date), dimensions.PRODUCT
    )


def dim_location(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the plant dimension from the material master's plant data."""
    return rebuild_dimension(
        Lake(spark, landing_dir, warehouse_dir), dimensions.LOCATION
    )


def dim_storage(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the storage location dimension from current stock, with a foreign key to the plant."""
    return rebuild_dimension(
        Lake(spark, landing_dir, warehouse_dir), dimensions.STORAGE
    )


def dim_supplier(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the supplier dimension from the current order headers."""
    return rebuild_dimension(
        Lake(spark, landing_dir, warehouse_dir), dimensions.SUPPLIER
    )


def dim_currency(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the currency dimension from the current order headers."""
    return rebuild_dimension(
        Lake(spark, landing_dir, warehouse_dir), dimensions.CURRENCY
    )


def dim_uom(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the unit of measure dimension from material base units and order item units."""
    return rebuild_dimension(Lake(spark, landing_dir, warehouse_dir), dimensions.UOM)


def dim_batch(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the batch dimension: one member per material and batch code in current stock."""
    return rebuild_dimension(Lake(spark, landing_dir, warehouse_dir), dimensions.BATCH)


def dim_customer(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the customer dimension from the markets that have sales history."""
    return rebuild_dimension(
        Lake(spark, landing_dir, warehouse_dir), dimensions.CUSTOMER
    )


def dim_customer_product(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the bridge table between customers and the products they have bought."""
    return rebuild_dimension(
        Lake(spark, landing_dir, warehouse_dir), dimensions.CUSTOMER_PRODUCT
    )


def dim_location_product(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the bridge table between plants and the products set up in them."""
    return rebuild_dimension(
        Lake(spark, landing_dir, warehouse_dir), dimensions.LOCATION_PRODUCT
    )


def fact_inventory(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Build the current stock fact for the run date, valued at each plant's standard cost."""
    return rebuild_fact(
        Lake(spark, landing_dir, warehouse_dir, run_date), facts.INVENTORY
    )


def fact_inventory_month_end_stock(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the month-end stock fact, valued at the period's moving average price."""
    return rebuild_fact(Lake(spark, landing_dir, warehouse_dir), facts.MONTH_END_STOCK)


def fact_purchase_order(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the order item fact, with ordered, delivered and open quantities and net value."""
    return rebuild_fact(Lake(spark, landing_dir, warehouse_dir), facts.PURCHASE_ORDER)


def fact_demand_actual(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the monthly sales fact by product and customer."""
    return rebuild_fact(Lake(spark, landing_dir, warehouse_dir), facts.DEMAND_ACTUAL)


def fact_demand_forecast(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the monthly forecast fact, with consensus forecast, system forecast and budget."""
    return rebuild_fact(Lake(spark, landing_dir, warehouse_dir), facts.DEMAND_FORECAST)


def fact_demand_forecast_snapshot(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the forecast snapshot fact by target and snapshot month, to measure accuracy by lag."""
    return rebuild_fact(
        Lake(spark, landing_dir, warehouse_dir), facts.FORECAST_SNAPSHOT
    )


def fact_batch_release_extern(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fact for all inspection lots, with lot, inspected and defective quantities."""
    return rebuild_fact(Lake(spark, landing_dir, warehouse_dir), facts.RELEASE_EXTERN)


def fact_batch_release_internal(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fact for internal inspection lots, excluding supplier deliveries."""
    return rebuild_fact(Lake(spark, landing_dir, warehouse_dir), facts.RELEASE_INTERNAL)
