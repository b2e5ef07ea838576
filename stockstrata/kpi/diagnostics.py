"""Forecast diagnostics: forecast value added (FVA) per planning step and bias per series."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.dates import in_calendar, in_last_months
from stockstrata.functions.measures import (
    absolute_error,
    ratio,
    total,
    weighted_accuracy,
)
from stockstrata.gold.dimensions import CUSTOMER, PRODUCT
from stockstrata.kpi.demand import PERIOD, aggregate_monthly_demand, with_material_group
from stockstrata.lake import Lake
from stockstrata.operators.lookup import lookup
from stockstrata.operators.time_series import previous_month_value
from stockstrata.settings import REPORTING_DATE
from stockstrata.silver.tables import DEMAND_ACTUAL, FORECAST_CANDIDATES

# Planning steps in process order, mapped to the forecast column each one produces.
PLANNING_STEPS = {
    "naive": "previous_sales",
    "statistical": "statistical_forecast",
    "ibp": "ibp_forecast",
    "consensus": "consensus_demand",
}

TRACKED_MONTHS = 12
TRACKING_LIMIT = 4


def forecast_value_added(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each planning step's accuracy gain over the previous step, by year and material group.

    The naive baseline is the previous month's sales. All steps are scored on the same records,
    those with sales and every forecast present, using absolute errors so they cannot cancel out.
    A negative value means the step reduces accuracy.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    series_key = ["material", "market"]
    sales_df = (
        lake.silver(DEMAND_ACTUAL, *series_key, PERIOD, "actual_qty")
        .where(in_calendar(PERIOD))
        .withColumn(
            "previous_sales", previous_month_value("actual_qty", series_key, PERIOD)
        )
    )
    complete_df = lookup(
        sales_df, lake.silver(FORECAST_CANDIDATES), [*series_key, PERIOD], how="inner"
    ).dropna()
    accuracy_exprs = [
        weighted_accuracy(
            F.sum("actual_qty"), F.sum(absolute_error("actual_qty", forecast_col))
        ).alias(f"accuracy_{step}")
        for step, forecast_col in PLANNING_STEPS.items()
    ]
    value_added_exprs = {
        f"added_by_{step}": F.col(f"accuracy_{step}")
        - F.col(f"accuracy_{previous_step}")
        for previous_step, step in pairwise(PLANNING_STEPS)
    }
    return (
        with_material_group(complete_df.withColumnRenamed("material", "matnr"), lake)
        .groupBy(F.year(PERIOD).alias("year"), "matkl")
        .agg(F.count("*").alias("cell_count"), *accuracy_exprs)
        .withColumns(value_added_exprs)
    )


def tracking_signal(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
    months: int = TRACKED_MONTHS,
    limit: float = TRACKING_LIMIT,
) -> DataFrame:
    """Flag consensus forecast bias per product and customer over the trailing ``months``.

    The tracking signal is the cumulative error divided by the mean absolute error. Random errors
    keep it near 0; when its magnitude exceeds ``limit``, ``bias`` is set to ``over`` or ``under``.
    """
    monthly_df = aggregate_monthly_demand(
        Lake(spark, landing_dir, warehouse_dir), PRODUCT, CUSTOMER
    )
    error = F.col("forecast_consensus") - F.col("actual_quantity")
    errors_df = (
        monthly_df.where(in_last_months(PERIOD, months, run_date))
        .groupBy("matnr", "customer_id")
        .agg(
            F.count("*").alias("month_count"),
            total(error).alias("summed_error"),
            total(F.abs(error)).alias("absolute_error"),
        )
    )
    scaled_error = F.col("summed_error") * F.col("month_count")
    threshold = F.col("absolute_error") * limit
    bias = F.when(scaled_error > threshold, "over").when(
        -scaled_error > threshold, "under"
    )
    return errors_df.withColumns(
        {"tracking_signal": ratio(scaled_error, "absolute_error"), "bias": bias}
    )
