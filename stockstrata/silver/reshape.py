"""Transformations that aggregate raw rows for fact joins and unpivot the wide forecast table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstrata.functions.measures import ratio
from stockstrata.operators.current import get_current_rows
from stockstrata.sources.definitions import (
    DEMAND_FORECAST,
    EKBE,
    EKET,
    MARCH,
    OUTWARD_MOVEMENT,
    QAVE,
    SNAPSHOT_COLUMNS,
)

VARIANCE_LAGS = (1, 2, 3)


def in_transit_by_period(march: DataFrame) -> DataFrame:
    """Sum in-transit stock by material, plant and fiscal period."""
    by_period = march.groupBy(*MARCH.cleaned("matnr", "werks", "lfgja", "lfmon"))
    return by_period.agg(F.sum(MARCH.clean("trame")).alias("in_transit_qty"))


def schedule_by_item(eket: DataFrame) -> DataFrame:
    """Return the total scheduled quantity and latest due date for each order item."""
    return eket.groupBy(*EKET.cleaned("ebeln", "ebelp")).agg(
        F.sum(EKET.clean("menge")).alias("scheduled_qty"),
        F.max(EKET.clean("eindt")).alias("next_schedule_date"),
    )


def current_schedule_by_item(eket: DataFrame) -> DataFrame:
    """Aggregate schedule lines by order item, using only the latest version of each line."""
    schedule_lines = get_current_rows(eket, EKET, ["ebeln", "ebelp", "eindt", "menge"])
    return schedule_lines.groupBy("ebeln", "ebelp").agg(
        F.sum("menge").alias("scheduled_qty"),
        F.max("eindt").alias("next_schedule_date"),
    )


def delivered_by_item(ekbe: DataFrame) -> DataFrame:
    """Sum goods movement quantities by order item, regardless of movement type or direction."""
    by_item = ekbe.groupBy(*EKBE.cleaned("ebeln", "ebelp"))
    return by_item.agg(F.sum(EKBE.clean("menge")).alias("delivered_qty"))


def signed_quantity() -> Column:
    """Return the quantity of a cleaned goods movement, negative for reversals and returns."""
    return F.when(F.col("shkzg") == OUTWARD_MOVEMENT, -F.col("menge")).otherwise(
        F.col("menge")
    )


def net_receipts_by_item(ekbe: DataFrame) -> DataFrame:
    """Deduplicate goods movement documents and sum their signed quantities by order item."""
    movements = get_current_rows(ekbe, EKBE, ["ebeln", "ebelp", "shkzg", "menge"])
    return movements.groupBy("ebeln", "ebelp").agg(
        F.sum(signed_quantity()).alias("delivered_qty")
    )


def decisions_by_lot(qave: DataFrame) -> DataFrame:
    """Return each lot's maximum decision code and latest date, possibly from different rows."""
    return qave.groupBy(*QAVE.cleaned("prueflos")).agg(
        F.max("vcode").alias("ud_code"), F.max(QAVE.clean("vdatum")).alias("ud_date")
    )


def standing_decisions(qave: DataFrame) -> DataFrame:
    """Return the latest usage decision for each lot, breaking ties by the highest code."""
    return (
        qave.dropna(subset=["prueflos", "vcode"])
        .select(*QAVE.cleaned("prueflos", "vcode", "vdatum"))
        .distinct()
        .groupBy("prueflos")
        .agg(
            F.max(F.struct("vdatum", "vcode")).alias("standing"),
            F.count("*").alias("decision_count"),
        )
        .select(
            "prueflos",
            F.col("standing.vcode").alias("ud_code"),
            F.col("standing.vdatum").alias("ud_date"),
            "decision_count",
        )
    )


def snapshots_from_wide(demand_forecast: DataFrame) -> DataFrame:
    """Unpivot the current forecast rows' snapshot columns, dropping null or unparseable values."""
    columns = [*DEMAND_FORECAST.grain, *SNAPSHOT_COLUMNS.values()]
    exploded = F.posexplode(F.array(*SNAPSHOT_COLUMNS.values())).alias(
        "place", "forecast_consensus"
    )
    lag = F.col("place") + 1
    return (
        get_current_rows(demand_forecast, DEMAND_FORECAST, columns)
        .where(F.col("period").isNotNull())
        .select(*DEMAND_FORECAST.grain, exploded)
        .where(F.col("forecast_consensus").isNotNull())
        .select(
            "material",
            "market",
            F.col("period").alias("target_date"),
            F.add_months("period", -lag).alias("snapshot_date"),
            lag.alias("lag_months"),
            "forecast_consensus",
        )
    )


def variance_from_snapshots(demand_forecast: DataFrame) -> DataFrame:
    """Compare each row's latest consensus forecast with its most recent snapshots."""
    consensus_column = "ibp_consensus_forecast"
    snapshots = {lag: SNAPSHOT_COLUMNS[lag] for lag in VARIANCE_LAGS}
    deltas = {
        lag: F.col(consensus_column) - F.col(snapshot)
        for lag, snapshot in snapshots.items()
    }
    columns = [*DEMAND_FORECAST.grain, consensus_column, *snapshots.values()]
    return get_current_rows(demand_forecast, DEMAND_FORECAST, columns).select(
        "material",
        "market",
        F.col("period").alias("period_date"),
        consensus_column,
        *(deltas[lag].alias(f"fcst_variance_snapshot_{lag}") for lag in VARIANCE_LAGS),
        *(
            (100 * ratio(deltas[lag], snapshots[lag])).alias(
                f"fcst_variance_perc_snapshot_{lag}"
            )
            for lag in VARIANCE_LAGS
        ),
    )
