"""Demand measures over time: month on month, year to date and trailing periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.dates import month_index
from stockstrata.functions.measures import accuracy, ratio
from stockstrata.gold.dimensions import CUSTOMER, PRODUCT
from stockstrata.kpi.demand import PERIOD, aggregate_monthly_demand
from stockstrata.lake import Lake
from stockstrata.operators import time_series

TRAILING_MONTHS = (3, 12)


def variance_trend(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return monthly variance (sales minus consensus) and its month-on-month change by customer."""
    monthly_df = aggregate_monthly_demand(
        Lake(spark, landing_dir, warehouse_dir), CUSTOMER
    )
    variance = F.col("actual_quantity") - F.col("forecast_consensus")
    previous_variance = time_series.previous_month_value(
        "variance_qty", ["customer_id"], PERIOD
    )
    return monthly_df.withColumn("variance_qty", variance).select(
        "customer_id",
        PERIOD,
        "actual_quantity",
        "forecast_consensus",
        "variance_qty",
        ratio("variance_qty", "actual_quantity").alias("variance_share"),
        (F.col("variance_qty") - previous_variance).alias("variance_change"),
    )


def year_to_date(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return year-to-date sales, forecast, budget, accuracy and attainment by product and month."""
    monthly_df = aggregate_monthly_demand(
        Lake(spark, landing_dir, warehouse_dir), PRODUCT
    )
    ytd_window = time_series.year_to_date_window(["matnr"], PERIOD)
    ytd_df = monthly_df.select(
        "matnr",
        PERIOD,
        F.sum("actual_quantity").over(ytd_window).alias("actual_ytd"),
        F.sum("forecast_consensus").over(ytd_window).alias("forecast_ytd"),
        F.sum("forecast_budget").over(ytd_window).alias("budget_ytd"),
    )
    return ytd_df.withColumns(
        {
            "fca_ytd": accuracy("actual_ytd", "forecast_ytd"),
            "attainment_ytd": ratio("actual_ytd", "budget_ytd"),
        }
    )


def trailing_periods(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    spans: Sequence[int] = TRAILING_MONTHS,
) -> DataFrame:
    """Return sales, forecast and accuracy per product and customer over trailing-month windows."""
    series_key = ["matnr", "customer_id"]
    monthly_df = aggregate_monthly_demand(
        Lake(spark, landing_dir, warehouse_dir), PRODUCT, CUSTOMER
    )
    sum_exprs = [
        F.sum(measure)
        .over(time_series.trailing_window(series_key, "month", span))
        .alias(f"{prefix}_{span}m")
        for span in spans
        for prefix, measure in (
            ("actual", "actual_quantity"),
            ("forecast", "forecast_consensus"),
        )
    ]
    accuracy_exprs = {
        f"fca_{span}m": accuracy(f"actual_{span}m", f"forecast_{span}m")
        for span in spans
    }
    indexed_df = monthly_df.withColumn("month", month_index(PERIOD))
    return indexed_df.select(*series_key, PERIOD, *sum_exprs).withColumns(
        accuracy_exprs
    )
