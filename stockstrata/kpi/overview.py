"""Executive overview reports: headline measures over time and for every slicer combination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.measures import accuracy, ratio, total
from stockstrata.gold.dimensions import CUSTOMER
from stockstrata.kpi.demand import (
    DEMAND_MEASURES,
    PERIOD,
    union_demand_facts,
    aggregate_monthly_demand,
    with_material_group,
)
from stockstrata.lake import Lake
from stockstrata.operators.combine import drill_across

SALES = "total_sales_history"
SLICERS = ("year", "month_number", "matkl", "customer_id")


def _with_year_and_month(monthly_df: DataFrame) -> DataFrame:
    date_parts = {"year": F.year(PERIOD), "month_number": F.month(PERIOD)}
    return monthly_df.withColumns(date_parts).withColumnRenamed(
        "actual_quantity", SALES
    )


def executive_overview(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return sales, consensus and IBP accuracy, and budget attainment by month, year and overall.

    Yearly subtotals have a null month, and the grand total also has a null year. Ratios are
    computed from the totals at each rollup level.
    """
    monthly_df = _with_year_and_month(
        aggregate_monthly_demand(Lake(spark, landing_dir, warehouse_dir))
    )
    measure_cols = (SALES, "forecast_consensus", "forecast_ibp", "forecast_budget")
    rollup_df = monthly_df.rollup("year", "month_number").agg(
        *(total(name).alias(name) for name in measure_cols)
    )
    return rollup_df.withColumns(
        {
            "fca_consensus": accuracy(SALES, "forecast_consensus"),
            "fca_ibp": accuracy(SALES, "forecast_ibp"),
            "budget_attainment": ratio(SALES, "forecast_budget"),
        }
    )


def slicer_cube(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Precompute the headline measures for all 16 combinations of the page's four slicers.

    ``slice_level`` is the grouping ID, a bitmask of the rolled-up slicers (year = 8, month = 4,
    material group = 2, customer = 1) that distinguishes subtotals from null values. Fact rows are
    pre-aggregated to the cube's finest grain to avoid expanding each one 16 times.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    base_grain = [PERIOD, "matkl", "customer_id"]
    demand_df = with_material_group(union_demand_facts(lake, CUSTOMER), lake)
    monthly_df = _with_year_and_month(
        drill_across(base_grain, demand_df.select(*base_grain, *DEMAND_MEASURES))
    )
    measure_cols = (SALES, "forecast_consensus", "forecast_budget")
    cube_df = monthly_df.cube(*SLICERS).agg(
        F.grouping_id().cast("int").alias("slice_level"),
        *(total(name).alias(name) for name in measure_cols),
    )
    return cube_df.select(
        "slice_level",
        *SLICERS,
        *measure_cols,
        accuracy(SALES, "forecast_consensus").alias("fca_consensus"),
        ratio(SALES, "forecast_budget").alias("budget_attainment"),
    )
