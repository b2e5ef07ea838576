"""Fact table definitions for the galaxy schema: columns and conformed dimensions."""

from __future__ import annotations

from dataclasses import replace

from stockstrata.functions.cleaning import QUANTITY_TYPE
from stockstrata.gold import fact_rows
from stockstrata.gold.dimensions import (
    BATCH,
    CURRENCY,
    CUSTOMER,
    LOCATION,
    PRODUCT,
    STORAGE,
    SUPPLIER,
    UOM,
)
from stockstrata.gold.model import DATE_KEY, Fact
from stockstrata.silver import tables as silver


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


_STOCK_POSITION_COLUMNS = _columns_of_type(
    "string", "tabname", "matnr", "plant_code", "storage_location_code", "batch_code"
)
_STOCK_MEASURES = _columns_of_type(QUANTITY_TYPE, *fact_rows.STOCK_MEASURES)
_SERIES_COLUMNS = _columns_of_type("string", "matnr", "customer_id")
_SILVER_SERIES_KEY = ("material", "market")

INVENTORY = Fact(
    "fact_inventory",
    fact_rows.inventory,
    identifiers=_STOCK_POSITION_COLUMNS | {DATE_KEY: "int"},
    dimensions=(PRODUCT, LOCATION, STORAGE, BATCH),
    measures={
        **_STOCK_MEASURES,
        "available_stock_qty": "decimal(19,4)",
        "total_stock_qty": "decimal(20,4)",
        "total_stock_value": "decimal(38,6)",
    },
    control_measure="total_stock_qty",
    unknown_where={BATCH: "tabname = 'MARD'"},
    has_one_date=True,
    prices=fact_rows.standard_costs,
)
MONTH_END_STOCK = Fact(
    "fact_inventory_month_end_stock",
    fact_rows.month_end_stock,
    identifiers=_STOCK_POSITION_COLUMNS
    | _columns_of_type("int", *fact_rows.FISCAL_PERIOD_COLUMNS, DATE_KEY),
    dimensions=(PRODUCT, LOCATION, STORAGE, BATCH),
    measures={
        **_STOCK_MEASURES,
        "total_stock_qty": "decimal(20,4)",
        "total_stock_value": "decimal(38,7)",
    },
    control_measure="total_stock_qty",
    unknown_where={BATCH: "tabname = 'MARDH'"},
    is_monthly=True,
    prices=fact_rows.moving_average_prices,
    price_keys={
        silver.MARDH: ("matnr", "werks", *fact_rows.FISCAL_PERIOD_COLUMNS),
        silver.MCHBH: ("matnr", "werks", *fact_rows.FISCAL_PERIOD_COLUMNS),
        silver.MBEWH: silver.MBEWH.grain,
    },
)
PURCHASE_ORDER = Fact(
    "fact_purchase_order",
    fact_rows.order_items,
    identifiers={
        **_columns_of_type(
            "string", "ebeln", "ebelp", "matnr", "supplier_id", "plant_code"
        ),
        **_columns_of_type(
            "string", "storage_location_code", "currency_code", "uom_code"
        ),
        DATE_KEY: "int",
    },
    dimensions=(PRODUCT, SUPPLIER, LOCATION, STORAGE, CURRENCY, UOM),
    measures={
        "order_quantity": QUANTITY_TYPE,
        "delivered_quantity": "decimal(28,4)",
        "open_quantity": "decimal(29,4)",
        "net_order_value": "decimal(37,8)",
    },
    control_measure="order_quantity",
    header=fact_rows.dated_headers,
    shared_inputs={
        silver.EKPO: fact_rows.ITEM_COLUMNS,
        silver.EKKO: silver.EKKO.columns,
        silver.MARA: silver.MARA.columns,
    },
)
DEMAND_ACTUAL = Fact(
    "fact_demand_actual",
    fact_rows.demand_actual,
    identifiers={DATE_KEY: "int"} | _SERIES_COLUMNS,
    dimensions=(PRODUCT, CUSTOMER),
    measures=_columns_of_type(
        QUANTITY_TYPE, "actual_quantity", "net_actual_quantity", "actual_revenue"
    ),
    control_measure="actual_quantity",
    is_monthly=True,
    series_keys={silver.DEMAND_ACTUAL: _SILVER_SERIES_KEY},
)
DEMAND_FORECAST = Fact(
    "fact_demand_forecast",
    fact_rows.demand_forecast,
    identifiers={DATE_KEY: "int"} | _SERIES_COLUMNS,
    dimensions=(PRODUCT, CUSTOMER),
    measures=_columns_of_type(
        QUANTITY_TYPE, "forecast_consensus", "forecast_ibp", "forecast_budget"
    ),
    control_measure="forecast_consensus",
    is_monthly=True,
    series_keys={silver.DEMAND_FORECAST: _SILVER_SERIES_KEY},
)
FORECAST_SNAPSHOT = Fact(
    "fact_demand_forecast_snapshot",
    fact_rows.forecast_snapshots,
    identifiers=_columns_of_type("int", DATE_KEY, "snapshot_key") | _SERIES_COLUMNS,
    dimensions=(PRODUCT, CUSTOMER),
    measures={"forecast_consensus": QUANTITY_TYPE},
    control_measure="forecast_consensus",
    is_monthly=True,
    series_keys={silver.DEMAND_FORECAST_SNAPSHOT: _SILVER_SERIES_KEY},
)
RELEASE_EXTERN = Fact(
    "fact_batch_release_extern",
    fact_rows.inspection_lots,
    identifiers={
        **_columns_of_type("string", "prueflos", "matnr", "plant_code", "batch_code"),
        DATE_KEY: "int",
    },
    dimensions=(PRODUCT, LOCATION, BATCH),
    measures={
        **_columns_of_type(QUANTITY_TYPE, "inspection_lot_qty", "inspected_qty"),
        "defective_qty": "decimal(19,4)",
    },
    control_measure="inspection_lot_qty",
)
RELEASE_INTERNAL = replace(
    RELEASE_EXTERN, name="fact_batch_release_internal", rows=fact_rows.internal_lots
)

FACTS = (
    INVENTORY,
    PURCHASE_ORDER,
    DEMAND_ACTUAL,
    DEMAND_FORECAST,
    RELEASE_EXTERN,
    RELEASE_INTERNAL,
    MONTH_END_STOCK,
    FORECAST_SNAPSHOT,
)

# Not materialized with the other facts: it is just its silver table with business column names.
SYSTEM_CONSENSUS = Fact(
    "fact_system_consensus",
    fact_rows.system_consensus,
    identifiers={DATE_KEY: "int"} | _SERIES_COLUMNS,
    dimensions=(PRODUCT, CUSTOMER),
    measures=_columns_of_type(
        QUANTITY_TYPE, "forecast_ibp_consensus", "forecast_lag3", "forecast_lag6"
    ),
    control_measure="forecast_ibp_consensus",
)
