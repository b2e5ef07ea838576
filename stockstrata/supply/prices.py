"""Purchase price variance against standard cost, in company currency and material base units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.cleaning import code
from stockstrata.functions.dates import fiscal_month_start
from stockstrata.functions.measures import ratio
from stockstrata.gold.fact_rows import (
    FISCAL_PERIOD_COLUMNS,
    ORDER_ITEM_KEY,
    get_order_headers,
)
from stockstrata.lake import Lake
from stockstrata.operators.lookup import lookup
from stockstrata.operators.time_series import join_as_of
from stockstrata.settings import COMPANY_CURRENCY
from stockstrata.silver import tables as silver
from stockstrata.sources.definitions import BOOKING_RATE

# Smaller differences are floating-point error and are treated as zero variance.
MIN_VARIANCE = 0.000001


def price_variance(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each item's order value with its value at standard cost.

    Uses the latest booking rate and plant cost as of the order date. Items with a missing rate,
    unit conversion or cost are retained, with nulls in the affected measures.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    items = lookup(
        _load_items_in_base_units(lake), _load_headers_with_rates(lake), ["ebeln"]
    )
    earlier_costs = F.filter("costs", lambda cost: cost["month"] <= F.col("order_date"))
    order_value = (
        F.col("menge").cast("double") * F.col("netpr") * F.col("exchange_rate")
    )
    difference = F.col("order_value") - F.col("standard_value")
    variance = F.when(F.abs(difference) < MIN_VARIANCE, 0).otherwise(difference)
    return (
        lookup(items, _load_cost_histories(lake), ["matnr", "plant_code"])
        .select(
            *(
                *ORDER_ITEM_KEY,
                "matnr",
                "plant_code",
                "supplier_id",
                "currency_code",
                "order_date",
            ),
            *("exchange_rate", "base_quantity"),
            F.array_max(earlier_costs)["cost"].alias("standard_cost"),
            order_value.alias("order_value"),
        )
        .withColumn("standard_value", F.col("base_quantity") * F.col("standard_cost"))
        .withColumn("price_variance", variance)
    )


def _positive_ratio(numerator: str, denominator: str) -> Column:
    return F.when(
        (F.col(numerator) > 0) & (F.col(denominator) > 0), ratio(numerator, denominator)
    )


def _load_items_in_base_units(lake: Lake) -> DataFrame:
    items = lake.silver(
        silver.EKPO, *ORDER_ITEM_KEY, "matnr", "werks", "meins", "menge", "netpr"
    )
    items = items.withColumns(
        {"plant_code": code(F.col("werks")), "meinh": code(F.col("meins"))}
    )
    materials = lake.silver(silver.MARA, "matnr", "meins").toDF("matnr", "base_unit")
    unit_ratio = _positive_ratio("umrez", "umren").alias("size")
    unit_conversions = lake.silver(silver.MARM).select("matnr", "meinh", unit_ratio)
    items = lookup(
        lookup(items, materials, ["matnr"]), unit_conversions, ["matnr", "meinh"]
    )
    factor = F.when(F.col("meinh") == code(F.col("base_unit")), 1.0).otherwise(
        F.col("size")
    )
    return items.withColumn("base_quantity", F.col("menge") * factor)


def _load_headers_with_rates(lake: Lake) -> DataFrame:
    headers = get_order_headers(lake)
    join_keys = ["currency_code", "order_date"]
    rates = lake.silver(silver.TCURR).where(F.col("kurst") == BOOKING_RATE)
    rates = rates.select("fcurr", "gdatu", _positive_ratio("ukurs", "ffact")).toDF(
        *join_keys, "rate"
    )
    rate = F.when(F.col("currency_code") == COMPANY_CURRENCY, 1.0).otherwise(
        F.col("rate")
    )
    headers_with_rates = lookup(
        headers, join_as_of(headers.select(*join_keys), rates, "rate"), join_keys
    )
    return headers_with_rates.withColumn("exchange_rate", rate)


def _load_cost_histories(lake: Lake) -> DataFrame:
    """Return a ``costs`` array for each material and plant, with at most one entry per month."""
    month = fiscal_month_start(*FISCAL_PERIOD_COLUMNS)
    cost = _positive_ratio("stprs", "peinh")
    prices = lake.silver(silver.MBEWH).select("matnr", "bwkey", month, cost)
    valid_prices = prices.toDF("matnr", "plant_code", "month", "cost").dropna()
    costs = F.collect_list(F.struct("month", "cost")).alias("costs")
    return valid_prices.groupBy("matnr", "plant_code").agg(costs)
