"""Fact variants with alternative business rules, each written to its own table.

The standard facts keep the simple rules that existing reports depend on. These variants are for
teams that need stricter rules.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.gold import fact_rows, facts
from stockstrata.gold.model import Fact
from stockstrata.gold.store import rebuild_fact
from stockstrata.lake import Lake
from stockstrata.settings import REPORTING_DATE
from stockstrata.silver import tables as silver
from stockstrata.sources.definitions import SUPPLIER_INSPECTION


def with_unknown_members(fact: Fact) -> Fact:
    """Return a fact variant that maps unmatched rows to the unknown member instead of null."""
    conditions = {
        dimension: f"{dimension.key} IS NULL OR {fact.unknown_where.get(dimension, 'false')}"
        for dimension in fact.dimensions
    }
    return replace(fact, name=f"{fact.name}_complete", unknown_where=conditions)


def _get_max_material_costs(lake: Lake) -> DataFrame:
    return (
        fact_rows.standard_costs(lake)
        .groupBy("matnr")
        .agg(F.max("price").alias("price"))
    )


def _get_moving_average_unit_prices(lake: Lake) -> DataFrame:
    return lake.silver(silver.MBEWH).select(
        "matnr",
        F.col("bwkey").alias("plant_code"),
        *fact_rows.FISCAL_PERIOD_COLUMNS,
        F.try_divide("verpr", "peinh").alias("price"),
    )


def _build_scheduled_net_orders(lake: Lake) -> DataFrame:
    orders = fact_rows.order_items(lake, deliveries=silver.EKBE_NET)
    return orders.join(lake.silver(silver.EKET_NET), fact_rows.ORDER_ITEM_KEY, "left")


def _build_supplier_lots_with_decisions(lake: Lake) -> DataFrame:
    lots = fact_rows.inspection_lots(lake).where(F.col("art") == SUPPLIER_INSPECTION)
    return lots.join(lake.silver(silver.LATEST_DECISION), "prueflos", "left")


INVENTORY_AT_MATERIAL_COST = replace(
    facts.INVENTORY,
    name="fact_inventory_at_material_cost",
    prices=_get_max_material_costs,
)
MONTH_END_STOCK_PER_UNIT = replace(
    facts.MONTH_END_STOCK,
    name="fact_month_end_stock_per_unit",
    prices=_get_moving_average_unit_prices,
    measures={**facts.MONTH_END_STOCK.measures, "total_stock_value": "decimal(38,6)"},
)
PURCHASE_ORDER_NET = replace(
    facts.PURCHASE_ORDER,
    name="fact_purchase_order_net",
    rows=_build_scheduled_net_orders,
    identifiers={**facts.PURCHASE_ORDER.identifiers, "next_schedule_date": "date"},
    measures={**facts.PURCHASE_ORDER.measures, "scheduled_qty": "decimal(28,4)"},
)
RELEASE_SUPPLIER = replace(
    facts.RELEASE_EXTERN,
    name="fact_batch_release_supplier",
    rows=_build_supplier_lots_with_decisions,
    identifiers={
        **facts.RELEASE_EXTERN.identifiers,
        "ud_code": "string",
        "ud_date": "date",
    },
)


def inventory_at_material_cost(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Value current stock at each material's highest unit cost, for non-plant valuation areas."""
    return rebuild_fact(
        Lake(spark, landing_dir, warehouse_dir, run_date), INVENTORY_AT_MATERIAL_COST
    )


def month_end_stock_per_unit(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Value month-end stock at the moving average price divided by the price unit."""
    return rebuild_fact(
        Lake(spark, landing_dir, warehouse_dir), MONTH_END_STOCK_PER_UNIT
    )


def purchase_orders_net(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the order fact net of reversals and returns, with each item's current schedule."""
    return rebuild_fact(Lake(spark, landing_dir, warehouse_dir), PURCHASE_ORDER_NET)


def supplier_releases(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the release fact for supplier deliveries, with each lot's latest usage decision."""
    return rebuild_fact(Lake(spark, landing_dir, warehouse_dir), RELEASE_SUPPLIER)


def complete_demand_forecast(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the forecast fact without null foreign keys, so BI tools' inner joins drop no rows."""
    fact = with_unknown_members(facts.DEMAND_FORECAST)
    return rebuild_fact(Lake(spark, landing_dir, warehouse_dir), fact)
