"""Forecast accuracy reports by product, by customer, and for system versus consensus forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.measures import (
    absolute_error,
    accuracy,
    ratio,
    total,
    weighted_accuracy,
)
from stockstrata.gold.dimensions import CUSTOMER, PRODUCT
from stockstrata.kpi.demand import (
    PERIOD,
    union_demand_facts,
    aggregate_monthly_demand,
    with_material_group,
)
from stockstrata.lake import Lake
from stockstrata.operators.combine import drill_across


def _compute_yearly_accuracy(lake: Lake, group_col: str) -> DataFrame:
    """Compute yearly consensus accuracy and weighted accuracy, grouped by ``group_col``.

    ``fca_consensus`` uses yearly totals, so over- and under-forecasts offset each other.
    ``fca_weighted`` sums absolute errors per month, product and customer, so they do not.
    """
    monthly_df = aggregate_monthly_demand(lake, PRODUCT, CUSTOMER)
    yearly_df = monthly_df.groupBy(F.year(PERIOD).alias("year"), group_col).agg(
        total("actual_quantity").alias("actual_quantity"),
        total("forecast_consensus").alias("forecast_consensus"),
        total(absolute_error("actual_quantity", "forecast_consensus")).alias(
            "absolute_error"
        ),
    )
    return yearly_df.withColumns(
        {
            "fca_consensus": accuracy("actual_quantity", "forecast_consensus"),
            "fca_weighted": weighted_accuracy("actual_quantity", "absolute_error"),
        }
    )


def accuracy_by_product(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the accuracy of the consensus forecast for each product and year."""
    return _compute_yearly_accuracy(Lake(spark, landing_dir, warehouse_dir), "matnr")


def accuracy_by_customer(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the accuracy of the consensus forecast for each customer and year."""
    return _compute_yearly_accuracy(
        Lake(spark, landing_dir, warehouse_dir), "customer_id"
    )


def customer_scorecard(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return consensus accuracy and budget attainment from each customer's yearly totals."""
    demand_df = union_demand_facts(
        Lake(spark, landing_dir, warehouse_dir), CUSTOMER
    ).select(
        F.year(PERIOD).alias("year"),
        "customer_id",
        "actual_quantity",
        "forecast_consensus",
        "forecast_budget",
    )
    return drill_across(["year", "customer_id"], demand_df).withColumns(
        {
            "fca_consensus": accuracy("actual_quantity", "forecast_consensus"),
            "budget_attainment": ratio("actual_quantity", "forecast_budget"),
        }
    )


def system_versus_consensus(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare planning system and consensus forecast errors by month and material group.

    Absolute errors are computed per product and customer before summing, so they cannot cancel out.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    errors_df = with_material_group(
        aggregate_monthly_demand(lake, PRODUCT, CUSTOMER), lake
    ).select(
        PERIOD,
        "matkl",
        "actual_quantity",
        "forecast_consensus",
        "forecast_ibp",
        (F.col("forecast_ibp") - F.col("forecast_consensus")).alias("forecast_gap"),
        absolute_error("actual_quantity", "forecast_consensus").alias(
            "consensus_error"
        ),
        absolute_error("actual_quantity", "forecast_ibp").alias("ibp_error"),
    )
    best_forecast = (
        F.when(F.col("consensus_error") < F.col("ibp_error"), "consensus")
        .when(F.col("ibp_error") < F.col("consensus_error"), "ibp")
        .otherwise("tie")
    )
    return drill_across([PERIOD, "matkl"], errors_df).withColumn(
        "closer", best_forecast
    )
