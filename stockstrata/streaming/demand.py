"""Incremental budget attainment and forecast accuracy from the sales and plan streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.cleaning import number
from stockstrata.functions.dates import in_calendar
from stockstrata.functions.measures import accuracy, ratio, total
from stockstrata.lake import Lake
from stockstrata.operators import current
from stockstrata.operators.combine import union_by_name
from stockstrata.operators.lookup import lookup
from stockstrata.sources.definitions import DEMAND_ACTUAL, DEMAND_FORECAST, Source
from stockstrata.storage.batches import FoldedTable, by_least
from stockstrata.storage.merge import partitions_of
from stockstrata.streaming.runner import MAX_BATCH_BYTES, run_with_staging

# Period comes first so that cells are stored sorted by month, which enables data skipping.
_CELL_GRAIN = ["period", "market", "material"]
_CURRENT_ROW_AGGREGATES = {"sales": "min(sales)", "plan": "min(plan)"}
_METRIC_COLUMNS = (
    "actual_quantity",
    "forecast_consensus",
    "forecast_budget",
    "fca_consensus",
    "budget_attainment",
)


def _aggregate_by_market(cells: DataFrame) -> DataFrame:
    market_totals = cells.groupBy("market", F.col("period").alias("period_date")).agg(
        total(number(F.col("sales.actual_qty"))).alias("actual_quantity"),
        total(number(F.col("plan.consensus_demand"))).alias("forecast_consensus"),
        total(number(F.col("plan.budget_volumes"))).alias("forecast_budget"),
    )
    return market_totals.withColumns(
        {
            "fca_consensus": accuracy("actual_quantity", "forecast_consensus"),
            "budget_attainment": ratio("actual_quantity", "forecast_budget"),
        }
    )


def track_budget_attainment(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update each market's monthly attainment and accuracy from new sales and plan rows.

    A correction must retract the row's previous value, which a running sum can't do, so the rows
    are stored in the silver table ``demand_cells_changes``. Only the affected markets and months
    are recomputed, once per run. Returns the updated gold result ``market_attainment``.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    silver = lake.warehouse.silver
    latest_aggs = by_least("age", *_METRIC_COLUMNS)
    pending = FoldedTable(silver, "arrived_cells", _CELL_GRAIN, _CURRENT_ROW_AGGREGATES)
    cells = FoldedTable(silver, "demand_cells", _CELL_GRAIN, _CURRENT_ROW_AGGREGATES)
    target = FoldedTable(
        lake.warehouse.gold,
        "market_attainment",
        ["market", "period_date"],
        latest_aggs,
        ["age"],
    )

    def read_versioned_stream(
        source: Source, last_column: str, alias: str
    ) -> DataFrame:
        raw = lake.landing.stream(source.name, source.schema, batch_bytes)
        return current.build_versioned_rows(
            raw, source, [last_column]
        ).withColumnRenamed(current.VERSION, alias)

    def recompute_affected_markets(changes: DataFrame) -> DataFrame:
        cells.add(changes, pending.last_batch())
        period_rows = cells.changes.read().where(
            F.col("period").isin(partitions_of(changes, "period"))
        )
        changed_keys = changes.select("period", "market").distinct()
        affected_rows = lookup(
            period_rows,
            changed_keys,
            changed_keys.columns,
            how="semi",
            null_matches=True,
        )
        return _aggregate_by_market(cells.fold(affected_rows)).withColumn(
            "age", pending.age()
        )

    sales = read_versioned_stream(DEMAND_ACTUAL, "actual_qty", "sales")
    plans = read_versioned_stream(DEMAND_FORECAST, "budget_volumes", "plan")
    updates = union_by_name([sales, plans]).where(in_calendar("period"))
    return run_with_staging(lake, updates, pending, target, recompute_affected_markets)
