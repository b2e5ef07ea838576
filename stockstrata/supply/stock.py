"""Inventory reports: month-end balances, safety stock shortfalls and projected stock.

Quantities are summed without unit-of-measure conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.dates import date_literal, fiscal_month_start, in_calendar
from stockstrata.functions.measures import to_report_decimal, zero_if_null, total
from stockstrata.gold.fact_rows import (
    FISCAL_PERIOD_COLUMNS,
    ORDER_ITEM_KEY,
    order_items,
    get_current_stock,
    get_stock_history,
)
from stockstrata.lake import Lake
from stockstrata.operators import time_series
from stockstrata.operators.combine import drill_across
from stockstrata.operators.lookup import lookup
from stockstrata.operators.sizing import repartition_by_size
from stockstrata.settings import REPORTING_DATE
from stockstrata.silver import tables as silver

PROJECTED_MONTHS = 6

_MATERIAL_PLANT_KEYS = ["matnr", "plant_code"]
_MATERIAL_PLANT_MONTH_KEYS = [*_MATERIAL_PLANT_KEYS, "month"]


def compute_month_end_balances(lake: Lake) -> DataFrame:
    """Return ``stock_qty`` and ``carried_qty`` by material, plant and ``month``, without gaps.

    The history has a row only for months in which a stock position had movements. Each balance is
    converted to a delta from the position's previous balance. Deltas are aggregated by material
    and plant before forward-filling, which avoids generating a row for every batch and month.
    """
    position_keys = [
        *_MATERIAL_PLANT_KEYS,
        "tabname",
        "storage_location_code",
        "batch_code",
    ]
    balance = F.col("total_stock_qty")
    previous_balance = F.lag(balance).over(
        time_series.monthly_window(position_keys, "month")
    )
    running_window = time_series.cumulative_window(_MATERIAL_PLANT_KEYS, "month")
    history = (
        get_stock_history(lake)
        .dropna(subset=_MATERIAL_PLANT_KEYS)
        .withColumn("month", fiscal_month_start(*FISCAL_PERIOD_COLUMNS))
        .where(in_calendar("month", lake.run_date))
    )
    deltas = repartition_by_size(history, *position_keys).withColumn(
        "change", balance - zero_if_null(previous_balance)
    )
    monthly_totals = (
        repartition_by_size(deltas, *_MATERIAL_PLANT_MONTH_KEYS)
        .groupBy(*_MATERIAL_PLANT_MONTH_KEYS)
        .agg(total("change").alias("change"), total(balance).alias("moved_qty"))
    )
    partitioned_totals = repartition_by_size(monthly_totals, *_MATERIAL_PLANT_KEYS)
    sparse_balances = partitioned_totals.withColumn(
        "stock_qty", F.sum("change").over(running_window)
    )
    filled_balances = time_series.forward_fill_months(
        sparse_balances, _MATERIAL_PLANT_KEYS, "month", lake.run_date
    )
    carried_qty = F.col("stock_qty") - zero_if_null(
        F.when(~F.col("is_carried"), F.col("moved_qty"))
    )
    return filled_balances.select(
        *_MATERIAL_PLANT_MONTH_KEYS, "stock_qty", carried_qty.alias("carried_qty")
    )


def carried_stock_trend(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Return month-end stock by material and plant for every month up to the run date.

    ``carried_qty`` is the stock with no movement that month. In-transit stock is never
    forward-filled.
    """
    lake = Lake(spark, landing_dir, warehouse_dir, run_date)
    in_transit = lake.silver(silver.MARCH_AGG).select(
        "matnr",
        F.col("werks").alias("plant_code"),
        fiscal_month_start(*FISCAL_PERIOD_COLUMNS).alias("month"),
        "in_transit_qty",
    )
    return lookup(
        compute_month_end_balances(lake), in_transit, _MATERIAL_PLANT_MONTH_KEYS
    ).select(
        *_MATERIAL_PLANT_KEYS,
        F.last_day("month").alias("month_end"),
        "stock_qty",
        "carried_qty",
        to_report_decimal("in_transit_qty").alias("in_transit_qty"),
    )


def safety_stock_shortfall(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return safety stock shortfalls by material and plant, before and after open orders."""
    lake = Lake(spark, landing_dir, warehouse_dir)
    open_qty = F.greatest("open_quantity", F.lit(0)).alias("on_order_qty")
    supply = drill_across(
        _MATERIAL_PLANT_KEYS,
        get_current_stock(lake).select(*_MATERIAL_PLANT_KEYS, "available_stock_qty"),
        order_items(lake).select(*_MATERIAL_PLANT_KEYS, open_qty),
    )
    planning_params = (
        lake.silver(silver.MARC, "matnr", "werks", "eisbe", "plifz", "webaz")
        .withColumnsRenamed({"werks": "plant_code", "eisbe": "safety_stock"})
        .dropna(subset=_MATERIAL_PLANT_KEYS)
        .where(F.col("safety_stock") > 0)
    )
    available = to_report_decimal("available_stock_qty")
    on_order = to_report_decimal("on_order_qty")
    shortfall = F.col("safety_stock") - available
    return (
        planning_params.join(supply, _MATERIAL_PLANT_KEYS, "left")
        .where(shortfall > 0)
        .select(
            *_MATERIAL_PLANT_KEYS,
            "safety_stock",
            available.alias("available_qty"),
            shortfall.alias("shortfall_qty"),
            on_order.alias("on_order_qty"),
            F.greatest(shortfall - on_order, F.lit(0)).alias("uncovered_qty"),
            (F.col("plifz").cast("bigint") + F.col("webaz")).alias(
                "replenishment_days"
            ),
        )
    )


def projected_stock(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
    months: int = PROJECTED_MONTHS,
) -> DataFrame:
    """Project available stock for each forecast material over the months after the run date.

    Scheduled deliveries increase stock and the consensus forecast reduces it. Unmet demand is
    lost, not backordered. No iteration is needed: cumulative lost demand is the largest deficit in
    the running balance to date, and closing stock is that balance plus cumulative lost demand.
    """
    flows = _build_planned_flows(
        Lake(spark, landing_dir, warehouse_dir, run_date), months
    )
    running_window = time_series.cumulative_window(["matnr"], "period_date")
    month_window = time_series.monthly_window(["matnr"], "period_date")
    net_flow = F.col("on_hand") + F.col("inbound_qty") - F.col("forecast_qty")
    return (
        flows.withColumn("balance", F.sum(net_flow).over(running_window))
        .withColumn(
            "lost", F.greatest(-F.min("balance").over(running_window), F.lit(0))
        )
        .withColumn("closing_qty", F.col("balance") + F.col("lost"))
        .select(
            "matnr",
            "period_date",
            F.coalesce(F.lag("closing_qty").over(month_window), "on_hand").alias(
                "opening_qty"
            ),
            "inbound_qty",
            "forecast_qty",
            "closing_qty",
            (F.col("lost") - zero_if_null(F.lag("lost").over(month_window))).alias(
                "unmet_qty"
            ),
        )
    )


def _build_planned_flows(lake: Lake, months: int) -> DataFrame:
    """Return forecast and deliveries for each horizon month, with on-hand stock in the first."""
    first_month = F.add_months(date_literal(lake.run_date.replace(day=1)), 1)
    last_month = F.add_months(first_month, months - 1)
    in_horizon = F.col("period_date").between(first_month, last_month)

    demand = (
        lake.silver(
            silver.DEMAND_FORECAST, "material", "period_date", "consensus_demand"
        )
        .toDF("matnr", "period_date", "forecast_qty")
        .where(in_horizon & F.isnotnull("matnr"))
    )
    schedule_lines = lake.silver(silver.EKET).withColumn(
        "period_date", F.trunc("eindt", "month")
    )
    item_materials = lake.silver(silver.EKPO, *ORDER_ITEM_KEY, "matnr")
    inbound = lookup(
        schedule_lines.where(in_horizon), item_materials, ORDER_ITEM_KEY, how="inner"
    ).select("matnr", "period_date", F.col("menge").alias("inbound_qty"))
    on_hand = get_current_stock(lake).select(
        "matnr",
        first_month.alias("period_date"),
        F.col("available_stock_qty").alias("on_hand"),
    )
    flows = drill_across(["matnr", "period_date"], demand, inbound, on_hand)

    horizon = F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")))
    month_spine = demand.select("matnr").distinct().withColumn("period_date", horizon)
    return month_spine.join(flows, ["matnr", "period_date"], "left").withColumns(
        {
            name: to_report_decimal(name)
            for name in ("forecast_qty", "inbound_qty", "on_hand")
        }
    )
