"""Stock cover and inventory turnover. Units of measure are not converted."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.dates import in_calendar, in_last_months
from stockstrata.functions.measures import ratio, total
from stockstrata.gold.facts import DEMAND_ACTUAL, INVENTORY
from stockstrata.kpi.demand import PERIOD, get_monthly_fact_rows
from stockstrata.lake import Lake
from stockstrata.operators.combine import drill_across, union_by_name
from stockstrata.operators.sizing import repartition_by_size
from stockstrata.settings import REPORTING_DATE
from stockstrata.supply.stock import compute_month_end_balances

RECENT_MONTHS = 6
EXCESS_MONTHS = 12


def stock_cover(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
    recent_months: int = RECENT_MONTHS,
    excess_months: int = EXCESS_MONTHS,
) -> DataFrame:
    """Return the months of cover for each stocked material at its recent sales rate.

    ``status`` is the first match among ``out_of_stock``, ``non_moving`` (no recent sales, net of
    returns), ``excess`` and ``normal``. The stock value shows the capital tied up.
    """
    lake = Lake(spark, landing_dir, warehouse_dir, run_date)
    stock = lake.fact(INVENTORY, ()).select(
        "matnr", "available_stock_qty", "total_stock_value"
    )
    sales = get_monthly_fact_rows(lake, DEMAND_ACTUAL).where(
        in_calendar(PERIOD, run_date)
    )
    sales_qty = F.col("actual_quantity")
    is_recent = in_last_months(PERIOD, recent_months, run_date)
    materials = (
        union_by_name([stock, sales.select("matnr", PERIOD, sales_qty)])
        .dropna(subset="matnr")
        .groupBy("matnr")
        .agg(
            F.count("available_stock_qty").alias("stock_rows"),
            total("available_stock_qty").alias("available_stock_qty"),
            total("total_stock_value", scale=6).alias("total_stock_value"),
            total(F.when(is_recent, sales_qty)).alias("recent_sales_qty"),
            F.max(F.when(sales_qty > 0, F.col(PERIOD))).alias("last_sale_month"),
        )
        .where(F.col("stock_rows") > 0)
    )
    available_qty = F.col("available_stock_qty")
    recent_sales_qty = F.col("recent_sales_qty")
    status = (
        F.when(available_qty <= 0, "out_of_stock")
        .when(recent_sales_qty <= 0, "non_moving")
        .when(
            available_qty * recent_months > recent_sales_qty * excess_months, "excess"
        )
        .otherwise("normal")
    )
    cover = F.when(
        recent_sales_qty > 0, ratio(available_qty * recent_months, recent_sales_qty)
    )
    return materials.withColumns({"months_of_cover": cover, "status": status})


def inventory_turnover(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Return each material's yearly turnover: quantity sold divided by average month-end stock.

    Only months with a stock balance count, so sales that predate the stock history don't inflate
    the turnover. Turnover is null unless the average stock is positive.
    """
    lake = Lake(spark, landing_dir, warehouse_dir, run_date)
    balances = compute_month_end_balances(lake).select(
        "matnr", F.col("month").alias(PERIOD), "stock_qty", F.lit(1).alias("plants")
    )
    sales = get_monthly_fact_rows(lake, DEMAND_ACTUAL).select(
        "matnr", PERIOD, "actual_quantity"
    )
    stock_and_sales = repartition_by_size(
        union_by_name([balances, sales]), "matnr", PERIOD
    )
    monthly_totals = drill_across(["matnr", PERIOD], stock_and_sales).where(
        F.col("plants") > 0
    )
    yearly_totals = monthly_totals.groupBy("matnr", F.year(PERIOD).alias("year")).agg(
        F.count("*").alias("stock_months"),
        total("actual_quantity").alias("actual_quantity"),
        ratio(F.sum("stock_qty"), F.count("*")).alias("average_stock_qty"),
    )
    avg_stock = F.col("average_stock_qty")
    return yearly_totals.withColumn(
        "turnover", F.when(avg_stock > 0, ratio("actual_quantity", avg_stock))
    )
