"""Conformed dimensions and their two bridge tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockstrata.functions.cleaning import code
from stockstrata.functions.dates import calendar_attributes, date_key, date_literal
from stockstrata.gold.model import DATE_KEY, Dimension
from stockstrata.lake import Lake
from stockstrata.settings import CALENDAR_END, CALENDAR_START, NO_BATCH, UNKNOWN_CODE
from stockstrata.silver import tables as silver
from stockstrata.silver.model import SilverTable

PRODUCT_ATTRIBUTES = ("mtart", "matkl", "meins", "ersda")


def _make_member_builder(
    table: SilverTable, **key_cols: str
) -> Callable[[Lake], DataFrame]:
    """Return a builder that selects distinct natural keys with no nulls from a silver table."""
    return (
        lambda lake: lake.silver(table, *key_cols.values())
        .toDF(*key_cols)
        .dropna()
        .distinct()
    )


def _days(lake: Lake) -> DataFrame:
    date_range = F.sequence(date_literal(CALENDAR_START), date_literal(CALENDAR_END))
    dates = lake.spark.range(0, 1, 1, 1).select(F.explode(date_range).alias("day"))
    columns = {DATE_KEY: date_key("day"), **calendar_attributes(F.col("day"))}
    return dates.withColumns(columns).drop("day")


def _build_products(lake: Lake) -> DataFrame:
    return lake.silver(silver.MARA).select(
        "matnr",
        *PRODUCT_ATTRIBUTES,
        date_literal(lake.run_date).alias("effective_from_date"),
        F.lit(None).cast("date").alias("effective_to_date"),
        F.lit(True).alias("is_current_flag"),
    )


def _units(lake: Lake) -> DataFrame:
    units = lake.silver(silver.MARA, "meins").union(lake.silver(silver.EKPO, "meins"))
    return units.select(code(F.col("meins")).alias("uom_code")).dropna().distinct()


def _build_batches(lake: Lake) -> DataFrame:
    stock = lake.silver(silver.MCHB, "matnr", "charg").toDF("matnr", "batch_code")
    return stock.dropna(subset="batch_code").distinct()


_build_plants = _make_member_builder(silver.MARC, plant_code="werks")
_build_storage_locations = _make_member_builder(
    silver.MARD, plant_code="werks", storage_location_code="lgort"
)
_build_suppliers = _make_member_builder(silver.EKKO, supplier_id="lifnr")
_build_currencies = _make_member_builder(silver.EKKO, currency_code="waers")
_build_customers = _make_member_builder(silver.DEMAND_ACTUAL, customer_id="market")
_build_customer_products = _make_member_builder(
    silver.DEMAND_ACTUAL, customer_id="market", matnr="material"
)
_build_plant_products = _make_member_builder(
    silver.MARC, plant_code="werks", matnr="matnr"
)

DATE = Dimension(
    "dim_date",
    DATE_KEY,
    ("calendar_date",),
    _days,
    unknown={"calendar_date": None, "month_name": UNKNOWN_CODE, "is_month_end": False},
)
PRODUCT = Dimension(
    "dim_product",
    "product_key",
    ("matnr",),
    _build_products,
    unknown={"is_current_flag": True},
)
LOCATION = Dimension("dim_location", "location_key", ("plant_code",), _build_plants)
STORAGE = Dimension(
    "dim_storage",
    "storage_key",
    ("plant_code", "storage_location_code"),
    _build_storage_locations,
    parents=(LOCATION,),
)
SUPPLIER = Dimension("dim_supplier", "supplier_key", ("supplier_id",), _build_suppliers)
CURRENCY = Dimension(
    "dim_currency", "currency_key", ("currency_code",), _build_currencies
)
UOM = Dimension("dim_uom", "uom_key", ("uom_code",), _units)
BATCH = Dimension(
    "dim_batch",
    "batch_key",
    ("matnr", "batch_code"),
    _build_batches,
    unknown={"batch_code": NO_BATCH},
)
CUSTOMER = Dimension(
    "dim_customer",
    "customer_key",
    ("customer_id",),
    _build_customers,
    always_matches_unknown=False,
)
CUSTOMER_PRODUCT = Dimension(
    "dim_customer_product",
    "customer_product_key",
    ("customer_id", "matnr"),
    _build_customer_products,
    parents=(CUSTOMER, PRODUCT),
)
LOCATION_PRODUCT = Dimension(
    "dim_location_product",
    "location_product_key",
    ("plant_code", "matnr"),
    _build_plant_products,
    parents=(LOCATION, PRODUCT),
)

DIMENSIONS = (
    DATE,
    PRODUCT,
    LOCATION,
    STORAGE,
    SUPPLIER,
    CURRENCY,
    UOM,
    BATCH,
    CUSTOMER,
    CUSTOMER_PRODUCT,
    LOCATION_PRODUCT,
)
