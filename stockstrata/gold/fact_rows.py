"""Source rows for each fact, with business column names and measures but no surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstrata.functions.cleaning import code
from stockstrata.functions.dates import date_key, fiscal_month_start, date_to_key
from stockstrata.functions.measures import zero_if_null
from stockstrata.gold.model import DATE_KEY
from stockstrata.lake import Lake
from stockstrata.settings import NO_BATCH
from stockstrata.silver import tables as silver
from stockstrata.silver.model import CleansedTable, SilverTable
from stockstrata.sources.definitions import SUPPLIER_INSPECTION

ORDER_ITEM_KEY = ["ebeln", "ebelp"]
ITEM_COLUMNS = (*ORDER_ITEM_KEY, "matnr", "werks", "lgort", "meins", "menge", "netpr")
FISCAL_PERIOD_COLUMNS = ["lfgja", "lfmon"]
STOCK_MEASURES = ("unrestricted_qty", "quality_qty", "blocked_qty")


def _union_stock(
    lake: Lake, non_batch_table: CleansedTable, batch_table: CleansedTable
) -> DataFrame:
    """Union non-batch and batch stock into a common schema."""

    def conform(
        table: CleansedTable, qty_columns: tuple[str, ...], batch: Column
    ) -> DataFrame:
        return lake.silver(table).select(
            F.lit(table.source.tabname).alias("tabname"),
            "matnr",
            F.col("werks").alias("plant_code"),
            F.col("lgort").alias("storage_location_code"),
            batch.alias("batch_code"),
            *(name for name in FISCAL_PERIOD_COLUMNS if name in table.columns),
            *(
                zero_if_null(column).alias(name)
                for column, name in zip(qty_columns, STOCK_MEASURES)
            ),
        )

    return (
        conform(non_batch_table, silver.NON_BATCH_STOCK_COLUMNS, F.lit(NO_BATCH))
        .union(conform(batch_table, silver.BATCH_STOCK_COLUMNS, F.col("charg")))
        .withColumn(
            "available_stock_qty", F.col("unrestricted_qty") + F.col("quality_qty")
        )
        .withColumn(
            "total_stock_qty", F.col("available_stock_qty") + F.col("blocked_qty")
        )
    )


def get_current_stock(lake: Lake) -> DataFrame:
    """Return current quantities for both batch and non-batch stock."""
    return _union_stock(lake, silver.MARD, silver.MCHB)


def get_stock_history(lake: Lake) -> DataFrame:
    """Return month-end stock quantities for the fiscal periods that had movements."""
    return _union_stock(lake, silver.MARDH, silver.MCHBH)


def standard_costs(lake: Lake) -> DataFrame:
    """Return the current unit cost by material and plant, using the valuation area as the plant."""
    prices = lake.silver(silver.MBEW, "matnr", "bwkey", "effective_unit_cost")
    return prices.toDF("matnr", "plant_code", "price")


def moving_average_prices(lake: Lake) -> DataFrame:
    """Return the moving average price per price unit by material, plant and fiscal period."""
    prices = lake.silver(
        silver.MBEWH, "matnr", "bwkey", *FISCAL_PERIOD_COLUMNS, "verpr"
    )
    return prices.toDF("matnr", "plant_code", *FISCAL_PERIOD_COLUMNS, "price")


def inventory(lake: Lake) -> DataFrame:
    """Return current stock with the run date as its date key."""
    return get_current_stock(lake).withColumn(
        DATE_KEY, F.lit(date_to_key(lake.run_date))
    )


def month_end_key() -> Column:
    """Return the date key of the last day of a row's fiscal period."""
    return date_key(F.last_day(fiscal_month_start(*FISCAL_PERIOD_COLUMNS)))


def month_end_stock(lake: Lake) -> DataFrame:
    """Return month-end stock with the last day of the month as its date key."""
    return get_stock_history(lake).withColumn(DATE_KEY, month_end_key())


def order_items(lake: Lake, deliveries: SilverTable = silver.EKBE_AGG) -> DataFrame:
    """Return order items with their ordered, delivered and open quantities and net value."""
    items = lake.silver(silver.EKPO, *ITEM_COLUMNS)
    ordered_qty = zero_if_null("menge")
    delivered_qty = zero_if_null("delivered_qty")
    return items.join(lake.silver(deliveries), ORDER_ITEM_KEY, "left").select(
        *ORDER_ITEM_KEY,
        "matnr",
        code(F.col("werks")).alias("plant_code"),
        code(F.col("lgort")).alias("storage_location_code"),
        code(F.col("meins")).alias("uom_code"),
        ordered_qty.alias("order_quantity"),
        delivered_qty.alias("delivered_quantity"),
        (ordered_qty - delivered_qty).alias("open_quantity"),
        (ordered_qty * zero_if_null("netpr")).alias("net_order_value"),
    )


def get_order_headers(lake: Lake) -> DataFrame:
    """Return the supplier, currency and date of each order."""
    headers = lake.silver(silver.EKKO, "ebeln", "lifnr", "waers", "aedat")
    return headers.toDF("ebeln", "supplier_id", "currency_code", "order_date")


def dated_headers(lake: Lake) -> DataFrame:
    """Return order headers with the order date key, which their items inherit."""
    return get_order_headers(lake).withColumn(DATE_KEY, date_key("order_date"))


def _select_demand_columns(
    df: DataFrame, month_column: str, *measures: Column | str
) -> DataFrame:
    return df.select(
        date_key(month_column).alias(DATE_KEY),
        F.col("material").alias("matnr"),
        F.col("market").alias("customer_id"),
        *measures,
    )


def demand_actual(lake: Lake) -> DataFrame:
    """Return monthly sales by product and customer."""
    return _select_demand_columns(
        lake.silver(silver.DEMAND_ACTUAL),
        "period_date",
        zero_if_null("actual_qty").alias("actual_quantity"),
        zero_if_null("net_actual_qty").alias("net_actual_quantity"),
        zero_if_null("actual_revenue").alias("actual_revenue"),
    )


def demand_forecast(lake: Lake) -> DataFrame:
    """Return monthly forecast and budget quantities by product and customer."""
    return _select_demand_columns(
        lake.silver(silver.DEMAND_FORECAST),
        "period_date",
        zero_if_null("consensus_demand").alias("forecast_consensus"),
        zero_if_null("ibp_forecast").alias("forecast_ibp"),
        zero_if_null("budget_volumes").alias("forecast_budget"),
    )


def system_consensus(lake: Lake) -> DataFrame:
    """Return the planning system's current consensus forecast and its lagged snapshots."""
    return _select_demand_columns(
        lake.silver(silver.SYSTEM_CONSENSUS),
        "period_date",
        zero_if_null("ibp_consensus_forecast").alias("forecast_ibp_consensus"),
        F.col("fcst_snapshot_3").alias("forecast_lag3"),
        F.col("fcst_snapshot_6").alias("forecast_lag6"),
    )


def forecast_snapshots(lake: Lake) -> DataFrame:
    """Return all forecast snapshots, including duplicates, with the target month as date key."""
    return _select_demand_columns(
        lake.silver(silver.DEMAND_FORECAST_SNAPSHOT),
        "target_date",
        date_key("snapshot_date").alias("snapshot_key"),
        "forecast_consensus",
    )


def inspection_lots(lake: Lake) -> DataFrame:
    """Return all inspection lots with the creation date as their date key."""
    lots = lake.silver(
        silver.QALS,
        *(
            "prueflos",
            "matnr",
            "werk",
            "charg",
            "art",
            "losmenge",
            "lmengeist",
            "ersteldat",
        ),
    )
    lot_size = zero_if_null("losmenge")
    inspected_qty = zero_if_null("lmengeist")
    return lots.select(
        "prueflos",
        "matnr",
        "art",
        F.col("werk").alias("plant_code"),
        F.col("charg").alias("batch_code"),
        date_key("ersteldat").alias(DATE_KEY),
        lot_size.alias("inspection_lot_qty"),
        inspected_qty.alias("inspected_qty"),
        (lot_size - inspected_qty).alias("defective_qty"),
    )


def internal_lots(lake: Lake) -> DataFrame:
    """Return inspection lots, excluding supplier deliveries and null inspection types."""
    return inspection_lots(lake).where(F.col("art") != SUPPLIER_INSPECTION)
