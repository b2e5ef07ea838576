"""ABC/XYZ classification of materials by revenue and demand variability, to guide stock policy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.dates import in_calendar
from stockstrata.functions.measures import ratio, total
from stockstrata.gold.facts import DEMAND_ACTUAL
from stockstrata.kpi.demand import PERIOD, get_monthly_fact_rows
from stockstrata.lake import Lake
from stockstrata.operators.combine import drill_across
from stockstrata.operators.lookup import lookup
from stockstrata.operators.running import with_running_total
from stockstrata.settings import REPORTING_DATE
from stockstrata.storage.staging import materialize

# Upper bounds on cumulative revenue percentage for classes A and B; the rest is C.
ABC_THRESHOLDS = {"A": 80, "B": 95}

# Upper bounds on the coefficient of variation for classes X and Y; the rest is Z.
XYZ_THRESHOLDS = {"X": 0.5, "Y": 1.0}

# Revenues are ranked in logarithmic buckets, each about 0.1% wide.
_BUCKETS_PER_LOG_UNIT = 1024


def abc_xyz_classes(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Classify each material per year by revenue (ABC) and monthly demand variability (XYZ).

    A material is in class A if materials with higher revenue make up less than 80% of all positive
    revenue, so ties share a class. Variability is the coefficient of variation of the monthly
    quantities, with months without sales counted as 0 up to the run date.
    """
    lake = Lake(spark, landing_dir, warehouse_dir, run_date)
    yearly_sales = materialize(_aggregate_yearly_sales(lake))
    materials = lookup(
        yearly_sales,
        _compute_cumulative_revenue(yearly_sales),
        ["year", "actual_revenue"],
    )
    preceding_revenue = F.col("through") - F.col("level_revenue")
    abc_conditions = {
        label: preceding_revenue * 100 < F.col("year_revenue") * limit
        for label, limit in ABC_THRESHOLDS.items()
    }
    # Round so that floating-point error can't misclassify a value exactly on a threshold.
    xyz_conditions = {
        label: F.round("variation", 9) <= limit
        for label, limit in XYZ_THRESHOLDS.items()
    }
    return materials.select(
        *yearly_sales.columns,
        ratio("through", "year_revenue").alias("cumulative_share"),
        _first_matching_label(abc_conditions, "C").alias("abc_class"),
        _first_matching_label(xyz_conditions, "Z").alias("xyz_class"),
    )


def _aggregate_yearly_sales(lake: Lake) -> DataFrame:
    sales = get_monthly_fact_rows(lake, DEMAND_ACTUAL).where(
        in_calendar(PERIOD, lake.run_date)
    )
    measures = ["actual_quantity", "actual_revenue"]
    monthly_sales = drill_across(
        ["matnr", PERIOD], sales.select("matnr", PERIOD, *measures).dropna()
    )
    yearly_sales = monthly_sales.groupBy(F.year(PERIOD).alias("year"), "matnr").agg(
        *(total(name).alias(name) for name in measures),
        F.count("*").alias("sold_months"),
        F.var_pop("actual_quantity").alias("variance"),
    )
    # Treat months without sales as a second, all-zero sample and compute the combined variance.
    month_count = F.when(
        F.col("year") == lake.run_date.year, lake.run_date.month
    ).otherwise(12)
    share = F.col("sold_months") / month_count
    mean = ratio("actual_quantity", "sold_months")
    stddev = F.sqrt(share * F.col("variance") + share * (1 - share) * mean * mean)
    variation = F.when(F.col("actual_quantity") > 0, ratio(stddev, share * mean))
    return yearly_sales.select("year", "matnr", *measures, variation.alias("variation"))


def _compute_cumulative_revenue(yearly_sales: DataFrame) -> DataFrame:
    """Return revenue totals for each year and distinct positive revenue value.

    ``level_revenue`` sums the materials tied at that value, ``through`` is the inclusive running
    total in descending revenue order, and ``year_revenue`` is the year's total positive revenue.
    """
    revenue = F.col("actual_revenue")
    positive_sales = yearly_sales.where(revenue > 0)
    running_totals = with_running_total(
        positive_sales.groupBy("year", revenue).agg(
            F.sum(revenue).alias("level_revenue")
        ),
        "through",
        group=["year"],
        order=-revenue,
        value=F.col("level_revenue"),
        bucket=-F.floor(F.log(revenue) * _BUCKETS_PER_LOG_UNIT),
    )
    yearly_totals = positive_sales.groupBy("year").agg(
        F.sum(revenue).alias("year_revenue")
    )
    return lookup(running_totals, yearly_totals, ["year"])


def _first_matching_label(conditions: dict[str, Column], default: str) -> Column:
    return F.coalesce(
        *(F.when(cond, label) for label, cond in conditions.items()), F.lit(default)
    )
