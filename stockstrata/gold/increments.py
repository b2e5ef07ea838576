"""Incremental loads that update existing gold tables without a full rebuild.

A merge also updates the stored silver table, the bridge tables and the foreign keys of the other
facts. Merges are idempotent, so an interrupted one can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.gold.dimensions import (
    CUSTOMER,
    CUSTOMER_PRODUCT,
    LOCATION_PRODUCT,
    PRODUCT,
    PRODUCT_ATTRIBUTES,
    UOM,
)
from stockstrata.gold.facts import DEMAND_ACTUAL, FACTS
from stockstrata.gold.merging import merge_dimension, merge_fact
from stockstrata.gold.model import DATE_KEY, Dimension
from stockstrata.gold.store import write_dimensions, write_missing_tables
from stockstrata.lake import Lake
from stockstrata.operators.combine import drill_across
from stockstrata.operators.lookup import lookup
from stockstrata.session import run_concurrently
from stockstrata.silver import tables as silver
from stockstrata.silver.merging import merge_silver
from stockstrata.silver.model import CleansedTable

# Default start timestamps for the incremental loads.
MATERIAL_LOAD_START = datetime(2024, 4, 1, tzinfo=timezone.utc)
SALES_LOAD_START = datetime(2025, 10, 1, tzinfo=timezone.utc)


def _merge_source(
    lake: Lake, since: datetime, table: CleansedTable, dimensions: Sequence[Dimension]
) -> None:
    """Merge a source's new rows into all existing downstream tables, in dependency order."""
    increment = lake.loaded_since(since, only=table.source)
    gold = lake.warehouse.gold
    if lake.warehouse.silver[table.name].exists():
        merge_silver(increment, table)
    for dimension in dimensions:
        if gold[dimension.name].exists():
            merge_dimension(lake, increment, dimension)
    dependent_facts = [fact for fact in FACTS if dimensions[0] in fact.dimensions]
    existing_facts = [fact for fact in dependent_facts if gold[fact.name].exists()]
    run_concurrently(
        lake.spark, lambda fact: merge_fact(lake, increment, fact), existing_facts
    )


def upsert_products(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = MATERIAL_LOAD_START,
) -> DataFrame:
    """Upsert the material rows loaded since the given timestamp into the product dimension.

    If the dimension doesn't exist, it is first built from the earlier rows. Returns every product
    with its previous and current surrogate key and its change type: inserted, updated or unchanged.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    if not lake.warehouse.gold[PRODUCT.name].exists():
        write_dimensions(lake.loaded_before(since), [PRODUCT])
    attributes = F.struct(*PRODUCT_ATTRIBUTES)
    previous_products = lake.dimension(PRODUCT).select(
        "matnr", F.col(PRODUCT.key).alias("previous_key"), attributes.alias("previous")
    )
    _merge_source(
        lake, since, silver.MARA, [PRODUCT, UOM, CUSTOMER_PRODUCT, LOCATION_PRODUCT]
    )

    change_type = (
        F.when(F.isnull("previous_key"), "inserted")
        .when(attributes == F.col("previous"), "unchanged")
        .otherwise("updated")
    )
    products = lake.dimension(PRODUCT).where(F.col(PRODUCT.key) > 0)
    return lookup(products, previous_products, ["matnr"], null_matches=True).select(
        "matnr",
        PRODUCT.key,
        "previous_key",
        *PRODUCT_ATTRIBUTES,
        change_type.alias("change_type"),
    )


def merge_sales(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = SALES_LOAD_START,
) -> DataFrame:
    """Merge the sales rows loaded since the given timestamp into the sales fact.

    If the fact doesn't exist, it is first built from the earlier rows. New customers are inserted
    into the customer dimension, and only the affected monthly partitions are rewritten. Returns
    the totals for every month, with counts of inserted and replaced rows.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    if not lake.warehouse.gold[PRODUCT.name].exists():
        write_dimensions(lake, [PRODUCT])
    write_missing_tables(lake.loaded_before(since), [DEMAND_ACTUAL])
    table = lake.warehouse.gold[DEMAND_ACTUAL.name]
    grain = list(DEMAND_ACTUAL.identifiers)
    existing_keys = table.read().select(*grain, F.lit(True).alias("was_stored"))

    _merge_source(lake, since, silver.DEMAND_ACTUAL, [CUSTOMER, CUSTOMER_PRODUCT])

    incoming_sales = DEMAND_ACTUAL.rows(lake.loaded_since(since))
    changes = lookup(incoming_sales, existing_keys, grain, null_matches=True).select(
        DATE_KEY,
        F.isnull("was_stored").cast("int").alias("inserted_rows"),
        F.isnotnull("was_stored").cast("int").alias("replaced_rows"),
    )
    measures = ["actual_quantity", "actual_revenue"]
    merged_sales = table.read().select(DATE_KEY, F.lit(1).alias("row_count"), *measures)
    is_rewritten = (F.col("inserted_rows") + F.col("replaced_rows") > 0).alias(
        "rewritten"
    )
    return drill_across([DATE_KEY], merged_sales, changes).select(
        DATE_KEY, "row_count", "inserted_rows", "replaced_rows", is_rewritten, *measures
    )
