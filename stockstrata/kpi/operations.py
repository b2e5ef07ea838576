"""Purchasing, stock and quality summaries, individually and combined with demand.

Codes missing from their dimension are reported as null, consistent with slicing by that dimension.
Units and currencies are not converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.measures import ratio
from stockstrata.gold import facts
from stockstrata.gold.dimensions import BATCH, CURRENCY, LOCATION, PRODUCT, SUPPLIER
from stockstrata.gold.model import resolve_surrogate_keys
from stockstrata.kpi.demand import PERIOD, member_code, get_monthly_fact_rows
from stockstrata.lake import Lake
from stockstrata.operators.combine import drill_across
from stockstrata.operators.lookup import lookup
from stockstrata.storage.staging import materialize

_PROCESS_MEASURES = {
    facts.DEMAND_ACTUAL: ["actual_quantity"],
    facts.DEMAND_FORECAST: ["forecast_consensus"],
    facts.PURCHASE_ORDER: ["order_quantity", "open_quantity"],
    facts.MONTH_END_STOCK: ["total_stock_qty"],
    facts.RELEASE_EXTERN: ["inspection_lot_qty", "defective_qty"],
}


def cross_process(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Combine demand, purchasing, month-end stock and defect totals by product and month."""
    lake = Lake(spark, landing_dir, warehouse_dir)
    grain = ["matnr", PERIOD]
    fact_dfs = [
        get_monthly_fact_rows(lake, fact, measures=measures).select(*grain, *measures)
        for fact, measures in _PROCESS_MEASURES.items()
    ]
    resolved_df = resolve_surrogate_keys(
        drill_across(grain, *fact_dfs), [PRODUCT], lake
    )
    product_totals_df = resolved_df.withColumn("matnr", member_code(PRODUCT))
    return drill_across(grain, product_totals_df.drop(PRODUCT.key))


def open_order_summary(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum ordered, delivered and open quantity and value by supplier, plant and currency."""
    dimensions = (SUPPLIER, LOCATION, CURRENCY)
    order_items_df = Lake(spark, landing_dir, warehouse_dir).fact(
        facts.PURCHASE_ORDER, dimensions
    )
    measures_df = order_items_df.select(
        *map(member_code, dimensions),
        F.lit(1).alias("item_count"),
        (F.col("open_quantity") > 0).cast("int").alias("open_items"),
        *facts.PURCHASE_ORDER.measures,
    )
    return drill_across(["supplier_id", "plant_code", "currency_code"], measures_df)


def defect_summary(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate overall and internal inspection lots and defects by product, plant and batch."""
    lake = Lake(spark, landing_dir, warehouse_dir)
    dimensions = (PRODUCT, LOCATION, BATCH)
    grain = ["matnr", "plant_code", "batch_code"]
    all_lots_df = lake.fact(facts.RELEASE_EXTERN, dimensions).select(
        *map(member_code, dimensions),
        F.lit(1).alias("lot_count"),
        (F.col("defective_qty") > 0).cast("int").alias("defective_lots"),
        F.lit(0).alias("internal_lots"),
        "inspection_lot_qty",
        "defective_qty",
    )
    internal_lots_df = lake.fact(facts.RELEASE_INTERNAL, dimensions).select(
        *map(member_code, dimensions),
        F.lit(1).alias("internal_lots"),
        F.col("defective_qty").alias("internal_defective_qty"),
    )
    totals_df = drill_across(grain, all_lots_df, internal_lots_df)
    return totals_df.withColumn(
        "defect_rate", ratio("defective_qty", "inspection_lot_qty")
    )


def stock_summary(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum current stock by product and plant, with each product's share of plant stock value."""
    dimensions = (PRODUCT, LOCATION)
    stock_df = Lake(spark, landing_dir, warehouse_dir).fact(facts.INVENTORY, dimensions)
    measures_df = stock_df.select(
        *map(member_code, dimensions),
        F.lit(1).alias("stock_rows"),
        "available_stock_qty",
        "blocked_qty",
        "total_stock_qty",
        "total_stock_value",
    )
    product_totals_df = materialize(drill_across(["matnr", "plant_code"], measures_df))
    # Aggregate and join to avoid skew: a window by plant would process a large plant in one task.
    plant_totals_df = product_totals_df.groupBy("plant_code").agg(
        F.sum("total_stock_value").alias("plant_value")
    )
    return (
        lookup(product_totals_df, plant_totals_df, ["plant_code"], null_matches=True)
        .withColumn("plant_value_share", ratio("total_stock_value", "plant_value"))
        .drop("plant_value")
    )
