"""Incremental order items, open quantities and daily receipts from the purchasing streams.

These jobs use no watermark because corrections and postings can arrive months late and must still
be counted. Each micro-batch only appends its own pre-aggregated rows, without reading any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.cleaning import code
from stockstrata.functions.measures import zero_if_null
from stockstrata.gold.fact_rows import ORDER_ITEM_KEY
from stockstrata.lake import Lake
from stockstrata.operators import current
from stockstrata.operators.lookup import lookup
from stockstrata.settings import LOADED_AT
from stockstrata.silver import tables as silver
from stockstrata.sources.definitions import EKBE, EKPO, OUTWARD_MOVEMENT
from stockstrata.storage.batches import FoldedTable, by_least, totals
from stockstrata.streaming.runner import (
    MAX_BATCH_BYTES,
    run_available_now,
    run_with_staging,
)

_ITEM_VALUE_COLUMNS = ["matnr", "werks", "menge", "netpr", "netwr"]
_MOVEMENT_COLUMNS = [*ORDER_ITEM_KEY, "belnr", "shkzg", "budat", "menge"]
_MOVEMENT_COUNT_AGG = {"movement_count": "sum(movement_count)"}


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial
    aggregation combines them before the shuffle. Requires the update output mode.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def upsert_order_items(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert new and corrected order items into the silver result ``order_items`` and return it.

    Rows are stored with their version, so a late-arriving older version can't overwrite them.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    columns = [*ORDER_ITEM_KEY, *_ITEM_VALUE_COLUMNS]
    latest_aggs = by_least(current.VERSION, *_ITEM_VALUE_COLUMNS, LOADED_AT)
    target = FoldedTable(
        lake.warehouse.silver,
        "order_items",
        ORDER_ITEM_KEY,
        latest_aggs,
        [current.VERSION],
    )
    raw = lake.landing.stream(EKPO.name, EKPO.schema, batch_bytes)
    updates = current.build_versioned_rows(raw, EKPO, columns).select(
        *current.unpack_version_columns(EKPO, columns),
        current.loaded_at().alias(LOADED_AT),
        current.VERSION,
    )
    run_available_now(lake, target.name, updates, target.add)
    return target.read()


def track_open_quantity(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update each order item's delivered and open quantity from new goods movements.

    The totals are additive, so the stream is stateless. Items with new movements are looked up
    once per run and merged into the gold result ``open_quantity``, which is returned.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    movements = lake.landing.stream(EKBE.name, EKBE.schema, batch_bytes).select(
        *EKBE.cleaned(*ORDER_ITEM_KEY),
        F.lit(1).alias("movement_count"),
        EKBE.clean("budat").alias("last_posting"),
        EKBE.clean("menge").alias("delivered_quantity"),
    )
    posting_aggs = _MOVEMENT_COUNT_AGG | {"last_posting": "max(last_posting)"}
    order_aggs = by_least("age", "order_quantity")
    delivery_aggs = totals("delivered_quantity")
    open_quantity_expr = (
        f"{order_aggs['order_quantity']} - {delivery_aggs['delivered_quantity']}"
    )
    target_aggs = (
        posting_aggs
        | order_aggs
        | delivery_aggs
        | {"open_quantity": open_quantity_expr}
    )
    pending = FoldedTable(
        lake.warehouse.silver,
        "moved_items",
        ORDER_ITEM_KEY,
        posting_aggs | delivery_aggs,
    )
    target = FoldedTable(
        lake.warehouse.gold, "open_quantity", ORDER_ITEM_KEY, target_aggs, ["age"]
    )

    def with_order_quantity(changes: DataFrame) -> DataFrame:
        items = lake.silver(silver.EKPO, *ORDER_ITEM_KEY, "menge")
        quantities = items.select(
            *ORDER_ITEM_KEY, zero_if_null("menge").alias("order_quantity")
        )
        return changes.join(quantities, ORDER_ITEM_KEY, "left").withColumn(
            "age", pending.age()
        )

    return run_with_staging(
        lake,
        movements.dropna(subset=ORDER_ITEM_KEY),
        pending,
        target,
        with_order_quantity,
    )


def track_daily_receipts(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update inward and outward totals by plant and posting date from new goods movements.

    Movements are deduplicated across the stream's entire history. Plants are looked up once per
    run, and the totals are merged into the gold result ``daily_receipts``, which is returned.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    is_outward = F.col("shkzg").eqNullSafe(OUTWARD_MOVEMENT)
    raw = lake.landing.stream(EKBE.name, EKBE.schema, batch_bytes)
    postings = current.get_all_rows(raw, EKBE, _MOVEMENT_COLUMNS).dropna(subset="budat")
    movements = _deduplicate_stream(postings).select(
        *ORDER_ITEM_KEY,
        F.col("budat").alias("posting_date"),
        F.lit(1).alias("movement_count"),
        F.when(~is_outward, F.col("menge")).alias("inward_qty"),
        F.when(is_outward, F.col("menge")).alias("outward_qty"),
    )
    warehouse = lake.warehouse
    sum_aggs = _MOVEMENT_COUNT_AGG | totals("inward_qty", "outward_qty")
    pending = FoldedTable(
        warehouse.silver, "posted_items", [*ORDER_ITEM_KEY, "posting_date"], sum_aggs
    )
    target = FoldedTable(
        warehouse.gold, "daily_receipts", ["posting_date", "plant_code"], sum_aggs
    )

    def with_plant(changes: DataFrame) -> DataFrame:
        items = lake.silver(silver.EKPO, *ORDER_ITEM_KEY, "werks")
        plants = items.select(*ORDER_ITEM_KEY, code(F.col("werks")).alias("plant_code"))
        return lookup(changes, plants, ORDER_ITEM_KEY)

    return run_with_staging(
        lake, movements, pending, target, with_plant, output_mode="update"
    )
