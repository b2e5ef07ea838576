"""Table definitions for the silver layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockstrata.silver import reshape
from stockstrata.silver.model import CleansedTable, DerivedColumn, ReshapedTable
from stockstrata.sources import definitions as sources

# Unrestricted, in-inspection and blocked stock columns in the non-batch and batch stock tables.
NON_BATCH_STOCK_COLUMNS = ("labst", "insme", "speme")
BATCH_STOCK_COLUMNS = ("clabs", "cinsm", "cspem")


def _is_flag_set(flag: Column) -> Column:
    return flag.eqNullSafe(sources.FLAG_SET)


def _define_cleansed_table(
    source: sources.Source, *columns: str, **options
) -> CleansedTable:
    """Define a table named after its source, with the grain columns followed by ``columns``."""
    return CleansedTable(source.name, source, (*source.grain, *columns), **options)


_PLAN_MONTH_GRAIN = ("material", "market", "period_date")
_PERIOD_DATE = {"period_date": DerivedColumn(("period",))}
_SNAPSHOT_RENAMES = {
    "target_date": DerivedColumn(("target_period",)),
    "snapshot_date": DerivedColumn(("snapshot_period",)),
    "forecast_consensus": DerivedColumn(("consensus_forecast",)),
}

# Materials, stock and prices
MARA = _define_cleansed_table(
    sources.MARA, "ersda", "mtart", "matkl", "meins", as_stored=("meins",)
)
MARC = _define_cleansed_table(
    sources.MARC,
    *("plifz", "webaz", "eisbe", "batch_management_flag"),
    derived={"batch_management_flag": DerivedColumn(("xchar",), _is_flag_set)},
)
MARD = _define_cleansed_table(sources.MARD, *NON_BATCH_STOCK_COLUMNS)
MCHB = _define_cleansed_table(sources.MCHB, *BATCH_STOCK_COLUMNS)
MARDH = _define_cleansed_table(sources.MARDH, *NON_BATCH_STOCK_COLUMNS)
MCHBH = _define_cleansed_table(sources.MCHBH, *BATCH_STOCK_COLUMNS)
MARCH_AGG = ReshapedTable(
    "march_agg",
    sources.MARCH,
    reshape.in_transit_by_period,
    ("matnr", "werks", "lfgja", "lfmon"),
    {"in_transit_qty": F.sum},
)
MBEW = _define_cleansed_table(
    sources.MBEW,
    *("stprs", "peinh", "effective_unit_cost"),
    derived={"effective_unit_cost": DerivedColumn(("stprs", "peinh"), F.try_divide)},
)
MBEWH = _define_cleansed_table(sources.MBEWH, "stprs", "verpr", "peinh")
CKMLCR = _define_cleansed_table(sources.CKMLCR, "stprs", "pvprs", "peinh")
MARM = _define_cleansed_table(sources.MARM, "umrez", "umren")
TCURR = _define_cleansed_table(sources.TCURR, "ukurs", "ffact")

# Purchasing
LFA1 = _define_cleansed_table(sources.LFA1, "name1", "land1")
EKKO = _define_cleansed_table(sources.EKKO, "lifnr", "waers", "aedat")
EKPO = _define_cleansed_table(
    sources.EKPO,
    *("matnr", "werks", "lgort", "meins", "menge", "netpr", "netwr", "aedat", "txz01"),
    as_stored=("werks", "lgort", "meins", "aedat"),
)
EKET = _define_cleansed_table(sources.EKET, "eindt", "menge")
EKET_AGG = ReshapedTable(
    "eket_agg",
    sources.EKET,
    reshape.schedule_by_item,
    EKPO.grain,
    {"scheduled_qty": F.sum, "next_schedule_date": F.max},
)
EKET_NET = ReshapedTable(
    "eket_net", sources.EKET, reshape.current_schedule_by_item, EKPO.grain
)
EKBE = _define_cleansed_table(sources.EKBE, "bwart", "shkzg", "budat", "menge")
EKBE_AGG = ReshapedTable(
    "ekbe_agg",
    sources.EKBE,
    reshape.delivered_by_item,
    EKPO.grain,
    {"delivered_qty": F.sum},
)
EKBE_NET = ReshapedTable(
    "ekbe_net", sources.EKBE, reshape.net_receipts_by_item, EKPO.grain
)

# Quality inspection
QALS = CleansedTable("qals", sources.QALS, tuple(sources.QALS.columns))
QAVE_AGG = ReshapedTable(
    "qave_agg",
    sources.QAVE,
    reshape.decisions_by_lot,
    QALS.grain,
    {"ud_code": F.max, "ud_date": F.max},
)
LATEST_DECISION = ReshapedTable(
    "latest_decision", sources.QAVE, reshape.standing_decisions, QALS.grain
)

# Demand planning
DEMAND_ACTUAL = CleansedTable(
    "demand_actual",
    sources.DEMAND_ACTUAL,
    (*_PLAN_MONTH_GRAIN, "actual_qty", "net_actual_qty", "actual_revenue"),
    _PERIOD_DATE,
)
DEMAND_FORECAST = CleansedTable(
    "demand_forecast",
    sources.DEMAND_FORECAST,
    (*_PLAN_MONTH_GRAIN, "consensus_demand", "ibp_forecast", "budget_volumes"),
    _PERIOD_DATE,
)
FORECAST_CANDIDATES = CleansedTable(
    "forecast_candidates",
    sources.DEMAND_FORECAST,
    (*_PLAN_MONTH_GRAIN, "consensus_demand", "ibp_forecast", "statistical_forecast"),
    _PERIOD_DATE,
)
SYSTEM_CONSENSUS = CleansedTable(
    "system_consensus",
    sources.DEMAND_FORECAST,
    (
        *_PLAN_MONTH_GRAIN,
        "ibp_consensus_forecast",
        "fcst_snapshot_3",
        "fcst_snapshot_6",
    ),
    _PERIOD_DATE,
)
DEMAND_FORECAST_SNAPSHOT = CleansedTable(
    "demand_forecast_snapshot",
    sources.DEMAND_FORECAST_SNAPSHOT,
    ("material", "market", *_SNAPSHOT_RENAMES),
    _SNAPSHOT_RENAMES,
    keep_repeats=True,
)
FORECAST_ISSUES = CleansedTable(
    "forecast_issues",
    sources.DEMAND_FORECAST_SNAPSHOT,
    DEMAND_FORECAST_SNAPSHOT.columns,
    _SNAPSHOT_RENAMES,
)
SNAPSHOT_FROM_WIDE = ReshapedTable(
    "snapshot_from_wide",
    sources.DEMAND_FORECAST,
    reshape.snapshots_from_wide,
    FORECAST_ISSUES.grain,
)
FORECAST_VARIANCE = ReshapedTable(
    "forecast_variance",
    sources.DEMAND_FORECAST,
    reshape.variance_from_snapshots,
    _PLAN_MONTH_GRAIN,
)

# Inputs to the gold dimensions and facts, largest first.
GOLD_INPUTS = (
    *(DEMAND_FORECAST_SNAPSHOT, DEMAND_FORECAST, DEMAND_ACTUAL),
    *(EKPO, EKBE_AGG, EKKO, QALS),
    *(MCHBH, MARDH, MBEWH, MCHB, MARD, MBEW, MARC, MARA),
)

# Tables written by every silver build.
CORE_TABLES = (*GOLD_INPUTS, EKET_AGG, QAVE_AGG, MARCH_AGG)

# Tables that reports read alongside the facts. Written by a full refresh and every build after it.
REPORT_TABLES = (
    *(FORECAST_ISSUES, FORECAST_CANDIDATES, SYSTEM_CONSENSUS),
    *(EKBE, EKET, LATEST_DECISION, LFA1, CKMLCR, MARM, TCURR),
)
