"""Point-in-time rebuild of the demand figures as of an earlier load timestamp."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.dates import in_calendar
from stockstrata.lake import Lake
from stockstrata.operators.combine import drill_across
from stockstrata.operators.lookup import lookup
from stockstrata.session import run_concurrently
from stockstrata.silver.tables import DEMAND_ACTUAL, DEMAND_FORECAST

YEAR_END_CLOSE = datetime(2025, 1, 1, tzinfo=timezone.utc)

_GRAIN = ["material", "market", "period_date"]


def replay_demand(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = YEAR_END_CLOSE,
) -> DataFrame:
    """Rebuild sales and forecasts from loads before ``cutoff``, and report later restatements.

    The replayed tables are written to the ``replay`` layer; raw and live tables are only read. Each
    month shows its as-of and current totals, and counts of late-arriving and corrected sales rows.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    as_of_lake = lake.loaded_before(cutoff)
    as_of_sales_df, as_of_forecast_df = run_concurrently(
        spark,
        lambda table: lake.warehouse.replay.save(table.name, as_of_lake.silver(table)),
        [DEMAND_ACTUAL, DEMAND_FORECAST],
    )

    baseline_df = as_of_sales_df.select(
        *_GRAIN,
        F.col("actual_qty").alias("actual_then"),
        F.lit(True).alias("was_known"),
    )
    is_corrected = F.col("was_known") & ~F.col("actual_qty").eqNullSafe(
        F.col("actual_then")
    )
    current_sales_df = lake.silver(DEMAND_ACTUAL, *_GRAIN, "actual_qty")
    sales_diff_df = lookup(
        current_sales_df, baseline_df, _GRAIN, null_matches=True
    ).select(
        "period_date",
        "actual_then",
        F.col("actual_qty").alias("actual_now"),
        F.isnull("was_known").cast("int").alias("late_rows"),
        is_corrected.cast("int").alias("corrected_rows"),
    )
    current_forecast_df = lake.silver(
        DEMAND_FORECAST, "period_date", "consensus_demand"
    )
    monthly_df = drill_across(
        ["period_date"],
        sales_diff_df,
        as_of_forecast_df.select(
            "period_date", F.col("consensus_demand").alias("forecast_then")
        ),
        current_forecast_df.select(
            "period_date", F.col("consensus_demand").alias("forecast_now")
        ),
    )
    return monthly_df.where(in_calendar("period_date")).select(
        "period_date",
        "actual_then",
        "actual_now",
        "forecast_then",
        "forecast_now",
        "late_rows",
        "corrected_rows",
    )
