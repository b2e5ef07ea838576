"""Simple exponential smoothing baseline for benchmarking planners' forecasts."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.dates import date_literal, in_calendar, month_index
from stockstrata.functions.measures import zero_if_null, ratio
from stockstrata.lake import Lake
from stockstrata.settings import REPORTING_DATE
from stockstrata.silver.tables import DEMAND_ACTUAL

ALPHAS = tuple(tenths / 10 for tenths in range(1, 10))
TIE_TOLERANCE = 1e-9


def _apply_exponential_smoothing(history: Column, alpha: Column) -> Column:
    """Smooth a series in one pass, returning the final ``level`` and total ``squared_error``."""

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return F.struct(
            (state["level"] + alpha * error).alias("level"),
            (state["squared_error"] + error * error).alias("squared_error"),
        )

    initial = F.struct(history[0].alias("level"), F.lit(0.0).alias("squared_error"))
    return F.aggregate(
        history, initial, update_state, lambda state: state.withField("alpha", alpha)
    )


def smoothing_baseline(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Fit each sales series and forecast the month after the run date.

    Each series spans its first sale to the run date, with missing months filled with 0, so the
    array size is bounded by the number of months in the calendar. Selects the smoothing factor
    with the lowest squared one-step-ahead error, breaking ties by the smallest factor.
    """
    sales = Lake(spark, landing_dir, warehouse_dir).silver(
        DEMAND_ACTUAL, "material", "market", "period_date", "actual_qty"
    )
    sales_entry = F.struct(
        month_index("period_date"), F.col("actual_qty").cast("double")
    )
    months = F.sequence(
        F.array_min(F.map_keys("sold")), month_index(date_literal(run_date))
    )
    threshold = F.array_min("fits.squared_error") * (1 + TIE_TOLERANCE)
    return (
        sales.dropna(subset=["material", "market"])
        .where(in_calendar("period_date", run_date))
        .groupBy("material", "market")
        .agg(F.map_from_entries(F.collect_list(sales_entry)).alias("sold"))
        .withColumn(
            "history",
            F.transform(months, lambda month: zero_if_null(F.col("sold")[month])),
        )
        .withColumn(
            "fits",
            F.transform(
                F.lit(list(ALPHAS)),
                partial(_apply_exponential_smoothing, F.col("history")),
            ),
        )
        .withColumn(
            "best", F.filter("fits", lambda fit: fit["squared_error"] <= threshold)[0]
        )
        .select(
            "material",
            "market",
            F.size("history").alias("month_count"),
            F.col("best.alpha").alias("alpha"),
            F.col("best.level").alias("next_forecast"),
            F.sqrt(ratio("best.squared_error", F.size("history") - 1)).alias("rmse"),
        )
    )
