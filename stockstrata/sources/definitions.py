"""Source definitions for the data model: columns, cleaning rules and expected grain."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockstrata.functions.cleaning import (
    Rule,
    code,
    day,
    material_number,
    month,
    number,
    supplier_number,
    text,
    whole_number,
)
from stockstrata.settings import LOADED_AT

# ERP system codes.
OUTWARD_MOVEMENT = "H"
GOODS_RECEIPT = "101"
SUPPLIER_INSPECTION = "01"
ACCEPTED_PREFIX = "A"
REJECTED_PREFIX = "R"
FLAG_SET = "X"
BOOKING_RATE = "M"

# Snapshot columns holding the consensus forecast as of 1 to 12 months before the period.
SNAPSHOT_COLUMNS = {lag: f"fcst_snapshot_{lag}" for lag in range(1, 13)}


@dataclass(frozen=True, eq=False)
class Source:
    """A raw source. All columns are ingested as strings, followed by the load timestamp.

    Attributes:
        name: The source name, which is also the base name of its CSV files.
        columns: The cleaning rule for each column, in schema order. This order breaks ties
            between versions of a row with the same load timestamp.
        grain: The columns expected to uniquely identify a row. Raw data may contain duplicates.
        landed_in: The Parquet table that stores the source, or ``None`` for CSV-only sources.
        is_export: Whether its files may have technical headers that need the mapping sheets.
        business_names: Each column's name in the mapping sheets, where it differs from this one.
        series: For sources processed per time series, the grain columns that identify a series.
            Each series is small, so a single shuffle on this key is enough for all steps.
    """

    name: str
    columns: Mapping[str, Rule]
    grain: tuple[str, ...] = ()
    landed_in: str | None = None
    is_export: bool = False
    business_names: Mapping[str, str] = field(default_factory=dict)
    series: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The raw schema as a DDL string."""
        return ", ".join(
            [*(f"{name} string" for name in self.columns), f"{LOADED_AT} timestamp"]
        )

    @property
    def tabname(self) -> str:
        """The discriminator value that identifies this source's rows in a shared table."""
        return self.name.upper()

    def clean(self, name: str) -> Column:
        """Return the cleaning expression for one raw column."""
        return self.columns[name](F.col(name))

    def cleaned(self, *names: str) -> list[Column]:
        """Return the cleaning expressions for raw columns, aliased to their original names."""
        return [self.clean(name).alias(name) for name in names]


def _numbers(*names: str) -> dict[str, Rule]:
    return dict.fromkeys(names, number)


_FISCAL_PERIOD = {"lfgja": whole_number, "lfmon": whole_number}
_ORDER_ITEM = {"ebeln": code, "ebelp": code}
_SERIES = {"material": material_number, "market": code}

_STOCK_COLUMNS = {
    "matnr": material_number,
    "tabname": text,
    "werks": code,
    "lgort": code,
    "charg": code,
    **_FISCAL_PERIOD,
    **_numbers("labst", "insme", "speme", "clabs", "cinsm", "cspem"),
}
_VALUATION_COLUMNS = {
    "matnr": material_number,
    "tabname": text,
    "bwkey": code,
    **_FISCAL_PERIOD,
    **_numbers("stprs", "verpr", "peinh"),
}

MARA = Source(
    "mara",
    {
        "matnr": material_number,
        "ersda": day,
        "mtart": text,
        "matkl": text,
        "meins": code,
    },
    grain=("matnr",),
    landed_in="mara",
)
MARC = Source(
    "marc",
    {
        "matnr": material_number,
        "werks": code,
        "plifz": whole_number,
        "webaz": whole_number,
        "eisbe": number,
        "xchar": text,
    },
    grain=("matnr", "werks"),
    landed_in="marc",
)
MARD = Source("mard", _STOCK_COLUMNS, ("matnr", "werks", "lgort"), "stock_levels")
MCHB = Source("mchb", _STOCK_COLUMNS, (*MARD.grain, "charg"), "stock_levels")
MARDH = Source("mardh", _STOCK_COLUMNS, (*MARD.grain, *_FISCAL_PERIOD), "stock_levels")
MCHBH = Source("mchbh", _STOCK_COLUMNS, (*MCHB.grain, *_FISCAL_PERIOD), "stock_levels")
MBEW = Source("mbew", _VALUATION_COLUMNS, ("matnr", "bwkey"), "valuation")
MBEWH = Source("mbewh", _VALUATION_COLUMNS, (*MBEW.grain, *_FISCAL_PERIOD), "valuation")
EKKO = Source(
    "ekko",
    {"ebeln": code, "lifnr": supplier_number, "waers": code, "aedat": day},
    grain=("ebeln",),
    landed_in="ekko",
)
EKPO = Source(
    "ekpo",
    {
        **_ORDER_ITEM,
        "matnr": material_number,
        "werks": code,
        "lgort": code,
        "meins": code,
        **_numbers("menge", "netpr", "netwr"),
        "aedat": day,
        "txz01": text,
    },
    grain=tuple(_ORDER_ITEM),
    landed_in="ekpo",
)
EKBE = Source(
    "ekbe",
    {
        **_ORDER_ITEM,
        "belnr": code,
        "bwart": text,
        "shkzg": text,
        "budat": day,
        "menge": number,
    },
    grain=(*_ORDER_ITEM, "belnr"),
    landed_in="ekbe",
)
QALS = Source(
    "qals",
    {
        "prueflos": code,
        "matnr": material_number,
        "werk": code,
        "charg": code,
        "art": text,
        **_numbers("losmenge", "lmengepr", "lmengeist", "lmengesch"),
        "ersteldat": day,
        "ktextlos": text,
    },
    grain=("prueflos",),
    landed_in="qals",
)
DEMAND_ACTUAL = Source(
    "demand_actual",
    {
        **_SERIES,
        "period": month,
        **_numbers("actual_qty", "net_actual_qty", "actual_revenue"),
    },
    grain=(*_SERIES, "period"),
    landed_in="demand_actual",
    is_export=True,
    business_names={"actual_qty": "sales_history"},
)
DEMAND_FORECAST = Source(
    "demand_forecast",
    {
        **_SERIES,
        "period": month,
        **_numbers("consensus_demand", "ibp_forecast", "budget_volumes"),
        **_numbers("statistical_forecast", "sc_forecast_override"),
        "forecast_selector": text,
        **_numbers("ibp_consensus_forecast", *SNAPSHOT_COLUMNS.values()),
    },
    grain=(*_SERIES, "period"),
    landed_in="demand_forecast",
    is_export=True,
)
DEMAND_FORECAST_SNAPSHOT = Source(
    "demand_forecast_snapshot",
    {
        **_SERIES,
        "target_period": month,
        "snapshot_period": month,
        "consensus_forecast": number,
    },
    grain=(*_SERIES, "target_period", "snapshot_period"),
    landed_in="demand_forecast_snapshot",
    is_export=True,
    series=tuple(_SERIES),
)

# Exchange rates and unit conversions.
TCURR = Source(
    "tcurr",
    {"kurst": code, "fcurr": code, "gdatu": day, **_numbers("ukurs", "ffact")},
    grain=("kurst", "fcurr", "gdatu"),
    landed_in="tcurr",
)
MARM = Source(
    "marm",
    {"matnr": material_number, "meinh": code, **_numbers("umrez", "umren")},
    grain=("matnr", "meinh"),
    landed_in="marm",
)

EKET = Source(
    "eket",
    {**_ORDER_ITEM, "etenr": code, "eindt": day, "menge": number},
    grain=(*_ORDER_ITEM, "etenr"),
)
QAVE = Source("qave", {"prueflos": code, "vcode": text, "vdatum": day})
MARCH = Source(
    "march",
    {"matnr": material_number, "werks": code, **_FISCAL_PERIOD, "trame": number},
)
LFA1 = Source(
    "lfa1", {"lifnr": supplier_number, "name1": text, "land1": code}, grain=("lifnr",)
)
CKMLCR = Source(
    "ckmlcr",
    {
        "matnr": material_number,
        "bwkey": code,
        "bdatj": whole_number,
        "poper": whole_number,
        **_numbers("stprs", "pvprs", "peinh"),
    },
    grain=("matnr", "bwkey", "bdatj", "poper"),
)

# These two landed tables each combine several sources, with ``tabname`` as the discriminator.
STOCK_LEVELS = Source(
    "stock_levels", _STOCK_COLUMNS, ("tabname", *MCHBH.grain), "stock_levels"
)
VALUATION = Source(
    "valuation", _VALUATION_COLUMNS, ("tabname", *MBEWH.grain), "valuation"
)

_STANDALONE_SOURCES = (
    MARA,
    MARC,
    EKKO,
    EKPO,
    EKBE,
    QALS,
    DEMAND_ACTUAL,
    DEMAND_FORECAST,
    DEMAND_FORECAST_SNAPSHOT,
)
LANDED_TABLES = (*_STANDALONE_SOURCES, STOCK_LEVELS, VALUATION)
LANDED_SOURCES = (*_STANDALONE_SOURCES, MARD, MCHB, MARDH, MCHBH, MBEW, MBEWH)


def get_sources_in_table(table: Source) -> list[Source]:
    """Return the sources that share a landed table, or an empty list for a single-source table."""
    return [
        src
        for src in LANDED_SOURCES
        if src.landed_in == table.name and src is not table
    ]
