"""Checks that reconcile quantities and values across layers and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.cleaning import number
from stockstrata.functions.dates import date_key
from stockstrata.functions.measures import to_report_decimal, zero_if_null, ratio, total
from stockstrata.gold import facts
from stockstrata.gold.fact_rows import get_current_stock
from stockstrata.gold.model import DATE_KEY
from stockstrata.lake import Lake
from stockstrata.operators import current
from stockstrata.operators.combine import drill_across, union_by_name
from stockstrata.silver.tables import CKMLCR, MBEW, MBEWH
from stockstrata.sources.definitions import DEMAND_ACTUAL


def sales_reconciliation(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile raw sales with the gold fact by month, accounting for dropped duplicates.

    The raw data and the fact are counted independently. If raw doesn't equal dropped plus gold, in
    row count or in quantity, the stored fact is stale or has lost rows.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    raw_by_grain = lake.raw(DEMAND_ACTUAL).groupBy(
        *DEMAND_ACTUAL.cleaned(*DEMAND_ACTUAL.grain)
    )
    latest_version = F.min(current.version(DEMAND_ACTUAL, ["actual_qty"]))
    grain_totals_df = raw_by_grain.agg(
        F.count("*").alias("bronze_rows"),
        total(DEMAND_ACTUAL.clean("actual_qty")).alias("bronze_qty"),
        zero_if_null(number(latest_version["actual_qty"])).alias("kept_qty"),
    )
    bronze_df = grain_totals_df.select(
        date_key("period").alias(DATE_KEY),
        "bronze_rows",
        "bronze_qty",
        (F.col("bronze_rows") - 1).alias("dropped_rows"),
        (F.col("bronze_qty") - F.col("kept_qty")).alias("dropped_qty"),
    )
    gold_df = lake.fact(facts.DEMAND_ACTUAL, ()).select(
        DATE_KEY,
        F.lit(1).alias("gold_rows"),
        (F.col("actual_quantity") < 0).cast("int").alias("negative_rows"),
        F.col("actual_quantity").alias("gold_qty"),
        F.col("actual_revenue").alias("gold_revenue"),
    )
    count_cols = ["bronze_rows", "dropped_rows", "gold_rows", "negative_rows"]
    sum_cols = ["bronze_qty", "dropped_qty", "gold_qty", "gold_revenue"]
    return drill_across([DATE_KEY], bronze_df, gold_df).select(
        DATE_KEY, *count_cols, *sum_cols
    )


def valuation_fanout(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure the fan-out per material if stock were joined to prices on the material alone.

    Prices are stored per valuation area, so that join duplicates each stock row for every area. The
    result is derived from totals (total stock times the sum of unit costs) without running it.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    stock_df = get_current_stock(lake).select(
        "matnr",
        "plant_code",
        F.lit(1).alias("stock_rows"),
        F.col("total_stock_qty").alias("qty"),
    )
    prices_df = lake.silver(MBEW).select(
        "matnr",
        F.col("bwkey").alias("plant_code"),
        F.lit(1).alias("valuation_rows"),
        ratio("stprs", "peinh").alias("cost"),
    )
    plant_totals_df = drill_across(["matnr", "plant_code"], stock_df, prices_df).dropna(
        subset="matnr"
    )
    fanout_factor = F.greatest(F.sum("valuation_rows"), F.lit(1))
    plant_value = F.when(F.isnotnull("plant_code"), F.col("qty") * F.col("cost"))
    material_totals_df = plant_totals_df.groupBy("matnr").agg(
        F.sum("stock_rows").alias("stock_rows"),
        F.sum("valuation_rows").alias("valuation_rows"),
        (F.sum("stock_rows") * fanout_factor).alias("fanned_rows"),
        total("qty").alias("stock_qty"),
        to_report_decimal(F.sum("qty") * fanout_factor).alias("fanned_qty"),
        (F.sum("qty") * F.sum("cost")).alias("value_by_material"),
        zero_if_null(F.sum(plant_value)).alias("value_by_plant"),
    )
    return material_totals_df.where(F.col("stock_rows") > 0)


def ledger_reconciliation(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the standard prices of the material ledger and the price history, by area and year.

    Stock is valued from the history while accounting posts from the ledger, so the two must match
    for each material and period. Prices are compared per unit, as they may be quoted for different
    quantities; a pair is ``unpriced`` if either side has no unit price.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    keys = ["matnr", "valuation_area", "fiscal_year", "fiscal_period"]
    price_dfs = [
        lake.silver(table, *table.grain, "stprs", "peinh")
        .toDF(*keys, f"{name}_price", f"{name}_units")
        .withColumn(f"in_{name}", F.lit(True))
        for name, table in (("ledger", CKMLCR), ("history", MBEWH))
    ]
    combined_df = union_by_name(price_dfs).dropna(subset=keys)
    agg_exprs = (
        F.max(name).alias(name) for name in combined_df.columns if name not in keys
    )
    pairs_df = combined_df.groupBy(*keys).agg(*agg_exprs)
    prices_match = F.when(
        (F.col("ledger_units") != 0) & (F.col("history_units") != 0),
        F.col("ledger_price") * F.col("history_units")
        == F.col("history_price") * F.col("ledger_units"),
    )
    in_both = F.col("in_ledger") & F.col("in_history")
    return pairs_df.groupBy("valuation_area", "fiscal_year").agg(
        F.count_if(prices_match).alias("agreeing"),
        F.count_if(~prices_match).alias("differing"),
        F.count_if(in_both & F.isnull(prices_match)).alias("unpriced"),
        F.count_if(F.isnull("in_history")).alias("only_in_ledger"),
        F.count_if(F.isnull("in_ledger")).alias("only_in_history"),
    )
