"""Data quality checks on raw sources for issues that cleaning and deduplication would mask."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions import cleaning
from stockstrata.functions.measures import (
    to_report_decimal,
    any_null,
    zero_if_null,
    total,
)
from stockstrata.lake import Lake
from stockstrata.operators import current
from stockstrata.operators.combine import literal_rows, union_by_name
from stockstrata.operators.profile import summary_rows
from stockstrata.operators.sizing import repartition_by_size
from stockstrata.settings import LOADED_AT
from stockstrata.sources.definitions import (
    DEMAND_FORECAST_SNAPSHOT,
    LANDED_SOURCES,
    LANDED_TABLES,
    Source,
)


def source_grain(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check each source for duplicate, conflicting and null keys at its declared grain.

    Duplicates are harmless if their values match. They conflict if their raw values differ in a
    non-key column, since the result then depends on which row deduplication keeps.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    key_stats = union_by_name(
        _aggregate_by_grain(lake.raw(source), source) for source in LANDED_SOURCES
    )
    source_stats = key_stats.groupBy("source_name").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("grain_count"),
        F.count_if(F.col("rows") > 1).alias("repeated_grains"),
        F.count_if("conflicts").alias("conflicting_grains"),
        F.count_if("has_null").alias("null_grains"),
        F.max("rows").alias("largest_group"),
    )
    names_df = literal_rows(
        spark, [[source.name] for source in LANDED_SOURCES], "source_name string"
    )
    return names_df.join(source_stats, "source_name", "left").fillna(0)


def _aggregate_by_grain(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return one row per grain key, comparing rows by a 64-bit hash to avoid shuffling text."""
    non_key_columns = [name for name in source.columns if name not in source.grain]
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*non_key_columns, *map(F.isnull, non_key_columns))
    return (
        repartition_by_size(
            raw_df.select(*source.cleaned(*source.grain), row_hash.alias("digest")),
            *source.grain,
        )
        .groupBy(*source.grain)
        .agg(
            F.count("*").alias("rows"),
            (F.min("digest") != F.max("digest")).alias("conflicts"),
        )
        .select(
            F.lit(source.name).alias("source_name"),
            "rows",
            "conflicts",
            any_null(source.grain).alias("has_null"),
        )
    )


def reject_counts(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count, per column, the raw values that can't be parsed as a number or date.

    Each rejected value is written to the ``quarantine`` audit table with its row's raw key.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    raw_dfs = {table: lake.raw(table) for table in LANDED_TABLES}
    quarantine_df = lake.warehouse.audit.save(
        "quarantine",
        union_by_name(
            _find_rejected_values(raw_df, table) for table, raw_df in raw_dfs.items()
        ),
    )
    join_keys = ["table_name", "column_name"]
    reject_stats = quarantine_df.groupBy(*join_keys).agg(
        F.count("*").alias("rejected_count"),
        F.min("raw_value").alias("smallest_rejected"),
    )
    null_counts = union_by_name(
        _count_nulls(raw_df, table) for table, raw_df in raw_dfs.items()
    )
    return null_counts.join(reject_stats, join_keys, "left").fillna(0, "rejected_count")


def _get_parsed_columns(table: Source) -> list[str]:
    return [
        name for name, rule in table.columns.items() if rule in cleaning.PARSING_RULES
    ]


def _count_nulls(raw_df: DataFrame, table: Source) -> DataFrame:
    counts = (
        {
            "table_name": table.name,
            "column_name": name,
            "row_count": F.count("*"),
            "null_count": F.count_if(F.isnull(name)),
        }
        for name in _get_parsed_columns(table)
    )
    return summary_rows(raw_df, counts)


def _find_rejected_values(raw_df: DataFrame, table: Source) -> DataFrame:
    parsed_columns = _get_parsed_columns(table)
    rejected_values = F.array(
        *(F.when(F.isnull(table.clean(name)), F.col(name)) for name in parsed_columns)
    )
    return (
        raw_df.select(
            *table.grain,
            LOADED_AT,
            F.posexplode(rejected_values).alias("place", "raw_value"),
        )
        .where(F.isnotnull("raw_value"))
        .select(
            F.lit(table.name).alias("table_name"),
            F.lit(parsed_columns)[F.col("place")].alias("column_name"),
            F.to_json(F.struct(*table.grain)).alias("raw_key"),
            "raw_value",
            LOADED_AT,
        )
    )


def key_collisions(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find material numbers that may collide from padding blanks or truncating long values."""
    lake = Lake(spark, landing_dir, warehouse_dir)
    material_numbers = union_by_name(
        lake.raw(table).select(
            F.lit(table.name).alias("table_name"),
            cleaning.code(F.col(name)).alias("spelling"),
        )
        for table in LANDED_TABLES
        for name, rule in table.columns.items()
        if rule is cleaning.material_number
    )
    unpadded = F.col("spelling")
    row_count = F.col("count")
    is_blank = unpadded == ""
    is_too_long = F.length(unpadded) > cleaning.MATERIAL_WIDTH
    return (
        material_numbers.dropna()
        .groupBy("table_name", unpadded)
        .count()
        .groupBy("table_name", cleaning.material_number(unpadded).alias("matnr"))
        .agg(
            zero_if_null(F.sum(F.when(is_blank, row_count))).alias("blank_rows"),
            zero_if_null(F.sum(F.when(is_too_long, row_count))).alias("long_rows"),
            zero_if_null(F.sum(F.when(~is_blank & ~is_too_long, row_count))).alias(
                "sound_rows"
            ),
            F.count_if(is_too_long).alias("long_values"),
        )
        .where(F.col("blank_rows") + F.col("long_rows") > 0)
    )


def snapshot_duplicates(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the forecasts that were loaded more than once, and how much they inflate the totals.

    The snapshot fact is not deduplicated, so each duplicate overstates the forecast at its lag.
    """
    source = DEMAND_FORECAST_SNAPSHOT
    forecast_column = "consensus_forecast"
    raw_df = Lake(spark, landing_dir, warehouse_dir).raw(source)
    forecast_value = cleaning.number(F.col(current.VERSION)[forecast_column])
    return (
        current.build_versioned_rows(
            current.partition_by_series(raw_df, source), source, [forecast_column]
        )
        .groupBy(*source.grain, forecast_value.alias("value"))
        .agg(F.count("*").alias("rows"), F.min(current.VERSION).alias(current.VERSION))
        .groupBy(*source.grain)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("value").alias("distinct_values"),
            total(F.col("value") * F.col("rows")).alias("total_qty"),
            to_report_decimal(F.min_by("value", current.VERSION)).alias("current_qty"),
        )
        .where(F.col("row_count") > 1)
        .withColumn("excess_qty", F.col("total_qty") - F.col("current_qty"))
        .withColumnsRenamed(
            {"target_period": "target_date", "snapshot_period": "snapshot_date"}
        )
    )
