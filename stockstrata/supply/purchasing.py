"""Supplier performance: overdue items, on-time rates, lead times and prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockstrata.functions.dates import date_literal, in_calendar
from stockstrata.functions.measures import to_report_decimal, ratio
from stockstrata.gold.fact_rows import ORDER_ITEM_KEY, get_order_headers, order_items
from stockstrata.gold.facts import PURCHASE_ORDER
from stockstrata.kpi.demand import PERIOD, get_monthly_fact_rows
from stockstrata.lake import Lake
from stockstrata.operators import quantiles, time_series
from stockstrata.operators.combine import drill_across
from stockstrata.operators.lookup import lookup
from stockstrata.settings import REPORTING_DATE
from stockstrata.silver import tables as silver
from stockstrata.silver.reshape import signed_quantity
from stockstrata.sources.definitions import GOODS_RECEIPT

ALL_SUPPLIERS = "ALL"
LEAD_TIME_PERCENTILES = (50, 90, 99)


def overdue_order_items(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """List the order items still open after their last scheduled delivery, with their supplier."""
    lake = Lake(spark, landing_dir, warehouse_dir)
    as_of_date = date_literal(run_date)
    schedules = lake.silver(silver.EKET_AGG).withColumnRenamed(
        "next_schedule_date", "due_date"
    )
    overdue = (
        order_items(lake)
        .where(F.col("open_quantity") > 0)
        .join(schedules.where(F.col("due_date") < as_of_date), ORDER_ITEM_KEY)
    )
    suppliers = lake.silver(silver.LFA1, "lifnr", "name1").toDF(
        "supplier_id", "supplier_name"
    )
    return lookup(
        lookup(overdue, get_order_headers(lake), ["ebeln"]), suppliers, ["supplier_id"]
    ).select(
        *ORDER_ITEM_KEY,
        "matnr",
        "plant_code",
        "supplier_id",
        "supplier_name",
        "due_date",
        F.datediff(as_of_date, "due_date").alias("days_overdue"),
        F.col("scheduled_qty").cast("decimal(38,4)").alias("scheduled_qty"),
        to_report_decimal("open_quantity").alias("open_quantity"),
    )


def delivery_performance(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Return each supplier's monthly share of commitments met on time and in full (OTIF).

    A commitment is an order item and one of its scheduled delivery dates. It is met if, by that
    date, receipts net of reversals and returns cover the cumulative quantity due. Schedule lines
    and receipts are aggregated to one row per item and day to avoid a many-to-many join.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    item_day_keys = [*ORDER_ITEM_KEY, "day"]
    schedule_lines = lake.silver(silver.EKET).select(
        *ORDER_ITEM_KEY,
        F.col("eindt").alias("day"),
        F.col("menge").alias("owed"),
        F.lit(1).alias("due"),
    )
    receipts = lake.silver(silver.EKBE).select(
        *ORDER_ITEM_KEY, F.col("budat").alias("day"), (-signed_quantity()).alias("owed")
    )
    backlog = F.col("backlog")
    commitments = (
        drill_across(item_day_keys, schedule_lines, receipts)
        .dropna(subset=ORDER_ITEM_KEY)
        .where(F.col("day") <= date_literal(run_date))
        .withColumn(
            "backlog",
            F.sum("owed").over(Window.partitionBy(*ORDER_ITEM_KEY).orderBy("day")),
        )
        .where(F.col("due") > 0)
    )
    suppliers = lake.silver(silver.EKKO, "ebeln", "lifnr").toDF("ebeln", "supplier_id")
    outcomes = lookup(commitments, suppliers, ["ebeln"]).select(
        "supplier_id",
        F.trunc("day", "month").alias("due_month"),
        F.lit(1).alias("commitments"),
        (backlog <= 0).cast("int").alias("met_commitments"),
        F.greatest(backlog, F.lit(0)).alias("missing_qty"),
    )
    monthly_totals = drill_across(["supplier_id", "due_month"], outcomes)
    return monthly_totals.withColumn(
        "on_time_rate", ratio("met_commitments", "commitments")
    )


def lead_time_quantiles(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return percentiles of the days from order to goods receipt, per supplier and for ``ALL``.

    Lead times are whole days bounded by the calendar range, so a histogram is as compact as a
    quantile sketch and gives exact results.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    movements = lake.silver(silver.EKBE, "ebeln", "bwart", "budat")
    receipts = movements.where((F.col("bwart") == GOODS_RECEIPT) & in_calendar("budat"))
    orders = get_order_headers(lake).where(
        F.isnotnull("supplier_id") & in_calendar("order_date")
    )
    histogram = (
        lookup(receipts, orders, ["ebeln"], how="inner")
        .withColumn("days", F.datediff("budat", "order_date"))
        .where(F.col("days") >= 0)
        .withColumn(
            "supplier_id", F.explode(F.array("supplier_id", F.lit(ALL_SUPPLIERS)))
        )
        .groupBy("supplier_id", "days")
        .agg(F.count("*").alias("receipts"))
    )
    ranked = quantiles.with_ranks(histogram, ["supplier_id"], "days", "receipts")
    return ranked.groupBy("supplier_id").agg(
        F.sum("receipts").alias("receipt_count"),
        *(
            quantiles.percentile("days", p).alias(f"p{p}_days")
            for p in LEAD_TIME_PERCENTILES
        ),
    )


def price_trend(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the monthly average price and its relative change, by material and supplier.

    Each price is compared with the most recent earlier month that has purchases in the same
    currency and order unit. Items without a positive quantity and value are excluded.
    """
    series_keys = ["matnr", "supplier_id", "currency_code", "uom_code"]
    quantity = F.col("order_quantity")
    value = F.col("net_order_value")
    items = (
        get_monthly_fact_rows(Lake(spark, landing_dir, warehouse_dir), PURCHASE_ORDER)
        .select(*series_keys, PERIOD, F.lit(1).alias("item_count"), quantity, value)
        .dropna(subset=series_keys)
        .where((quantity > 0) & (value > 0))
    )
    window = time_series.monthly_window(series_keys, PERIOD)
    price_delta = F.col("mean_price") - F.col("previous_price")
    return (
        drill_across([*series_keys, PERIOD], items)
        .withColumn("mean_price", ratio(value, quantity))
        .withColumn("previous_month", F.lag(PERIOD).over(window))
        .withColumn("previous_price", F.lag("mean_price").over(window))
        .withColumn("price_change", ratio(price_delta, "previous_price"))
    )
