"""Forecast lag reports: accuracy by lag and stability across snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.dates import in_calendar, month_index, months_between_keys
from stockstrata.functions.measures import (
    absolute_error,
    accuracy,
    to_report_decimal,
    zero_if_null,
    ratio,
    total,
    weighted_accuracy,
)
from stockstrata.gold.facts import DEMAND_ACTUAL, FORECAST_SNAPSHOT, SYSTEM_CONSENSUS
from stockstrata.gold.model import DATE_KEY
from stockstrata.kpi.demand import PERIOD, get_monthly_fact_rows
from stockstrata.lake import Lake
from stockstrata.operators.combine import union_by_name
from stockstrata.operators.sizing import task_count
from stockstrata.operators.time_series import monthly_window
from stockstrata.settings import REPORTING_DATE
from stockstrata.silver import tables as silver

REPORTED_LAGS = (3, 6)
MAX_LAG_MONTHS = 12

_SERIES_KEY = ["material", "market"]
_SERIES_MONTH_KEY = [*_SERIES_KEY, "target_date"]


def snapshot_lag() -> Column:
    """Return the calendar months from snapshot date to target date for snapshot fact rows."""
    return months_between_keys(DATE_KEY, "snapshot_key")


def lag_analysis(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    lags: Sequence[int] = REPORTED_LAGS,
) -> DataFrame:
    """Compare monthly sales with the consensus snapshot at each exact lag, in months.

    If a snapshot is missing, its forecast and accuracy are null, with no fallback to another one.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    sales_df = get_monthly_fact_rows(lake, DEMAND_ACTUAL).select(
        PERIOD, "actual_quantity"
    )
    snapshots_df = (
        get_monthly_fact_rows(lake, FORECAST_SNAPSHOT)
        .select(PERIOD, snapshot_lag().alias("lag"), "forecast_consensus")
        .where(F.col("lag").isin(*lags))
    )
    forecast_exprs = [
        F.sum(F.when(F.col("lag") == lag, F.col("forecast_consensus")))
        .cast("decimal(38,4)")
        .alias(f"forecast_lag{lag}")
        for lag in lags
    ]
    grouped_by_month = union_by_name([sales_df, snapshots_df]).groupBy(PERIOD)
    return grouped_by_month.agg(
        total("actual_quantity").alias("actual_quantity"), *forecast_exprs
    ).withColumns(
        {
            f"fca_lag{lag}": accuracy("actual_quantity", f"forecast_lag{lag}")
            for lag in lags
        }
    )


def system_consensus_accuracy(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the accuracy of the planning system's own consensus by month, by year and overall.

    Scores the current consensus and the three- and six-month lagged values recorded in the plan.
    Accuracy is null where a lagged value is missing. Yearly subtotals have a null month, and the
    grand total also has a null year.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    measure_cols = ["actual_quantity", *SYSTEM_CONSENSUS.measures]
    demand_df = union_by_name(
        get_monthly_fact_rows(lake, fact) for fact in (DEMAND_ACTUAL, SYSTEM_CONSENSUS)
    )
    sum_exprs = [F.sum(name).cast("decimal(38,4)").alias(name) for name in measure_cols]
    grouped_by_month = demand_df.groupBy(
        F.year(PERIOD).alias("year"), F.month(PERIOD).alias("month_number")
    )
    rollup_df = (
        grouped_by_month.agg(*sum_exprs).rollup("year", "month_number").agg(*sum_exprs)
    )
    rollup_df = rollup_df.withColumns(
        {name: to_report_decimal(name) for name in measure_cols[:2]}
    )
    return rollup_df.withColumns(
        {
            name.replace("forecast", "fca"): accuracy(measure_cols[0], name)
            for name in measure_cols[1:]
        }
    )


def accuracy_by_lag(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Return accuracy and bias of the consensus by target year, at each lag up to a year.

    Each forecast for a month up to the run date is compared with sales for the same material,
    market and month. Sales with no forecast at a given lag are excluded from that lag's metrics.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    snapshots_df = (
        lake.silver(silver.FORECAST_ISSUES)
        .dropna()
        .withColumn(
            "lag_months", month_index("target_date") - month_index("snapshot_date")
        )
        .where(
            in_calendar("target_date", run_date)
            & F.col("lag_months").between(1, MAX_LAG_MONTHS)
        )
    )
    sales_df = lake.silver(
        silver.DEMAND_ACTUAL, "material", "market", "period_date", "actual_qty"
    )
    joined_df = _with_sales(
        snapshots_df, sales_df.where(in_calendar("period_date", run_date))
    )
    lag_totals_df = joined_df.groupBy(
        F.year("target_date").alias("year"), "lag_months"
    ).agg(
        F.count("*").alias("cell_count"),
        total("actual_qty").alias("actual_quantity"),
        total("forecast_consensus").alias("forecast_consensus"),
        total(absolute_error(zero_if_null("actual_qty"), "forecast_consensus")).alias(
            "absolute_error"
        ),
    )
    signed_error = F.col("forecast_consensus") - F.col("actual_quantity")
    return lag_totals_df.withColumns(
        {
            "bias": ratio(signed_error, "actual_quantity"),
            "fca_weighted": weighted_accuracy("actual_quantity", "absolute_error"),
        }
    )


def _with_sales(snapshots_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Add ``actual_qty`` to snapshots, joining on the series key to reuse their partitioning."""
    sales_by_month = F.map_from_entries(
        F.collect_list(F.struct("period_date", "actual_qty"))
    )
    grouped_by_series = sales_df.repartition(
        task_count(snapshots_df), *_SERIES_KEY
    ).groupBy(*_SERIES_KEY)
    joined_df = snapshots_df.join(
        grouped_by_series.agg(sales_by_month.alias("sold")).hint("shuffle_hash"),
        _SERIES_KEY,
        "left",
    )
    return joined_df.withColumn(
        "actual_qty", F.try_element_at("sold", "target_date")
    ).drop("sold")


def forecast_stability(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize forecast revisions between consecutive snapshots for each target month.

    Only combinations of material, market and target month with at least two snapshots are included.
    ``stability`` is 1 minus the ratio of summed absolute revisions to summed absolute prior values.
    """
    snapshots_df = (
        Lake(spark, landing_dir, warehouse_dir).silver(silver.FORECAST_ISSUES).dropna()
    )
    forecast = F.col("forecast_consensus")
    previous_forecast = F.col("earlier")
    revisions_df = (
        snapshots_df.withColumn(
            "earlier",
            F.lag(forecast).over(monthly_window(_SERIES_MONTH_KEY, "snapshot_date")),
        )
        .groupBy(*_SERIES_MONTH_KEY)
        .agg(
            F.count(previous_forecast).alias("pairs"),
            F.count_if(forecast != previous_forecast).alias("changed_pairs"),
            F.sum(F.abs(forecast - previous_forecast)).alias("revision"),
            F.sum(F.abs(previous_forecast)).alias("revised_base"),
            F.stddev_samp(forecast).alias("stddev"),
            (F.max(forecast) - F.min(forecast)).cast("double").alias("range"),
        )
        .where(F.col("pairs") > 0)
    )
    return revisions_df.groupBy("target_date").agg(
        F.count("*").alias("cell_count"),
        F.sum("changed_pairs").alias("changed_pairs"),
        total("revision").alias("revision_qty"),
        F.avg("stddev").alias("mean_stddev"),
        F.avg("range").alias("mean_range"),
        (1 - ratio(F.sum("revision"), F.sum("revised_base"))).alias("stability"),
    )
