"""SCD Type 2 product dimension, reconstructed from the material master's load history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockstrata.functions.dates import to_utc_date
from stockstrata.gold.dimensions import PRODUCT, PRODUCT_ATTRIBUTES
from stockstrata.lake import Lake
from stockstrata.operators import current
from stockstrata.operators.keys import with_surrogate_key
from stockstrata.silver import tables as silver
from stockstrata.sources.definitions import MARA


def build_product_versions(mara: DataFrame) -> DataFrame:
    """Return one row for each date range in which a material's attributes were unchanged.

    Only the latest record per material and day is kept, which bounds each window partition by the
    number of load days.
    """
    daily = current.build_versioned_rows(mara, MARA, PRODUCT_ATTRIBUTES).where(
        F.isnotnull("matnr")
    )
    daily = daily.withColumn("effective_from_date", to_utc_date(current.loaded_at()))
    window = Window.partitionBy("matnr").orderBy("effective_from_date")
    attributes = F.struct(*PRODUCT_ATTRIBUTES)
    next_start_date = F.lead("effective_from_date").over(window)
    versions = (
        current.get_latest_versions(daily, MARA, "effective_from_date")
        .select(
            *current.unpack_version_columns(
                MARA, ["matnr", *PRODUCT_ATTRIBUTES], silver.MARA.as_stored
            ),
            "effective_from_date",
        )
        .withColumn("is_repeat", attributes.eqNullSafe(F.lag(attributes).over(window)))
        .where(~F.col("is_repeat"))
        .drop("is_repeat")
        .withColumn("effective_to_date", F.date_sub(next_start_date, 1))
        .withColumn("is_current_flag", F.isnull("effective_to_date"))
    )
    return with_surrogate_key(versions, ["matnr", "effective_from_date"], PRODUCT.key)


def product_history(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every product version with its effective date range."""
    lake = Lake(spark, landing_dir, warehouse_dir)
    return lake.warehouse.gold.save(
        "dim_product_history", build_product_versions(lake.raw(MARA))
    )
