"""Reports defined by a set of semantic model measures and a grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockstrata.kpi.demand import PERIOD
from stockstrata.kpi.semantic_model import Filters, Span, evaluate_measures
from stockstrata.lake import Lake
from stockstrata.settings import CALENDAR_END, CALENDAR_START

FULL_CALENDAR_FILTER: Filters = {
    "year": range(CALENDAR_START.year, CALENDAR_END.year + 1)
}

HEADLINE_MEASURES = (
    "total_sales_history",
    "forecast_consensus",
    "fca_consensus",
    "fca_lag3",
    "budget_attainment",
    "order_quantity",
    "open_quantity",
    "stock_value",
    "month_end_stock_qty",
    "defect_rate",
    "internal_defective_qty",
)


def any_grain(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    measures: Sequence[str] = HEADLINE_MEASURES,
    grain: Sequence[str] = (PERIOD, "matkl"),
    filters: Filters | None = None,
    span: Span | None = None,
) -> DataFrame:
    """Evaluate measures at any grain; defaults to headline measures by month and material group.

    Without filters, all fact rows are included and undated rows are grouped under a null date.
    """
    return evaluate_measures(
        Lake(spark, landing_dir, warehouse_dir), measures, grain, filters, span
    )


def _evaluate_by_period(
    lake: Lake, measures: Sequence[str], grain: Sequence[str], span: Span | None = None
) -> DataFrame:
    """Evaluate measures by period, excluding undated fact rows as they belong to no period."""
    return evaluate_measures(lake, measures, grain, FULL_CALENDAR_FILTER, span)


def sales_history(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return gross sales, net sales and revenue by quarter and material type."""
    measures = ["total_sales_history", "net_sales", "revenue"]
    grain = ["year", "quarter", "mtart"]
    return _evaluate_by_period(Lake(spark, landing_dir, warehouse_dir), measures, grain)


def system_accuracy(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the accuracy of the planning system's forecast by year and product."""
    measures = ["total_sales_history", "forecast_ibp", "fca_ibp"]
    return _evaluate_by_period(
        Lake(spark, landing_dir, warehouse_dir), measures, ["year", "matnr"]
    )


def budget_attainment(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return sales against budget by quarter and material group."""
    measures = ["total_sales_history", "forecast_budget", "budget_attainment"]
    grain = ["year", "quarter", "matkl"]
    return _evaluate_by_period(Lake(spark, landing_dir, warehouse_dir), measures, grain)


def lag_accuracy_by_group(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return consensus accuracy at lags of three and six months, by year and material group."""
    measures = [
        "total_sales_history",
        "forecast_lag3",
        "forecast_lag6",
        "fca_lag3",
        "fca_lag6",
    ]
    return _evaluate_by_period(
        Lake(spark, landing_dir, warehouse_dir), measures, ["year", "matkl"]
    )


def actual_versus_forecast(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return monthly sales, consensus forecast and IBP forecast by material type."""
    measures = ["total_sales_history", "forecast_consensus", "forecast_ibp"]
    return _evaluate_by_period(
        Lake(spark, landing_dir, warehouse_dir), measures, [PERIOD, "mtart"]
    )


def spend_to_date(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return year-to-date purchase order measures by supplier, currency and month."""
    measures = ["order_quantity", "order_value", "delivered_share"]
    grain = ["supplier_id", "currency_code", PERIOD]
    return _evaluate_by_period(
        Lake(spark, landing_dir, warehouse_dir), measures, grain, span="ytd"
    )


def trailing_defect_rate(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    months: int = 3,
) -> DataFrame:
    """Return the defect rate by plant and material group over a trailing window of ``months``."""
    measures = ["inspection_lot_qty", "defective_qty", "defect_rate"]
    grain = ["plant_code", "matkl", PERIOD]
    return _evaluate_by_period(
        Lake(spark, landing_dir, warehouse_dir), measures, grain, span=months
    )
