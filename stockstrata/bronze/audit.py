"""Audits of delivered files: load status, malformed records and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockstrata.functions import csv_text
from stockstrata.functions.measures import zero_if_null
from stockstrata.lake import Lake
from stockstrata.operators.lookup import lookup
from stockstrata.session import run_concurrently
from stockstrata.sources.deliveries import (
    BAD_HEADER,
    FILE_COLUMNS,
    Deliveries,
    is_extract,
    is_loadable,
)


def header_faults(files: DataFrame) -> DataFrame:
    """Return header fields whose empty or duplicate column names prevent a file from loading."""
    column_name = F.col("column_name")
    name_count = F.size(F.filter("columns", lambda other: other == column_name))
    fault = F.when(column_name == "", "empty_name").when(name_count > 1, "collision")
    fields = F.posexplode("columns").alias("place", "column_name")
    return (
        files.where(F.col("status") == BAD_HEADER)
        .select(*FILE_COLUMNS, "header", "columns", fields)
        .select(
            *FILE_COLUMNS,
            (F.col("place") + 1).alias("position"),
            F.get("header", F.col("place")).alias("header_field"),
            column_name,
            fault.alias("fault"),
        )
        .where(F.isnotnull("fault"))
    )


def malformed_records(deliveries: Deliveries) -> DataFrame:
    """Return records in loadable files whose field count does not match the header."""
    records = _with_field_counts(deliveries, *FILE_COLUMNS)
    return records.where(F.col("field_count") != F.col("column_count"))


def summarize_files(deliveries: Deliveries) -> DataFrame:
    """Return every file with its total, short and long record counts (null if not loadable)."""
    field_count_diff = F.col("field_count") - F.col("column_count")
    counts = {
        "record_count": F.count("*"),
        "short_records": F.count_if(field_count_diff < 0),
        "long_records": F.count_if(field_count_diff > 0),
    }
    by_file = _with_field_counts(deliveries, "file_id").groupBy("file_id")
    file_counts = by_file.agg(*(count.alias(name) for name, count in counts.items()))
    files = deliveries.files().join(file_counts, "file_id", "left")
    return files.withColumns(
        {name: F.when(is_loadable(), zero_if_null(name)) for name in counts}
    )


def _with_field_counts(deliveries: Deliveries, *file_columns: str) -> DataFrame:
    lines = deliveries.lines(
        F.lit(True), *file_columns, F.size("columns").alias("column_count")
    )
    return lines.withColumn("field_count", F.size(csv_text.split_fields(F.col("line"))))


def file_audit(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each delivered file's load status, record counts and the file it duplicates, if any.

    Details are written to the audit tables ``delivered_files``, ``malformed_records`` and
    ``header_faults``. Duplicates are detected by digest to avoid shuffling whole files.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    deliveries = lake.landing.deliveries()
    audit = lake.warehouse.audit
    tables = {
        "delivered_files": summarize_files(deliveries).join(
            deliveries.digests(), "file_id", "left"
        ),
        "malformed_records": malformed_records(deliveries),
        "header_faults": header_faults(deliveries.files()),
    }
    files, *_ = run_concurrently(
        spark, lambda name: audit.save(name, tables[name]), tables
    )

    dedup_keys = ["source_root", "file_name", "digest"]
    originals = files.groupBy(*dedup_keys).agg(
        F.min_by("file_id", F.struct("arrived_ts", "file_id")).alias("original_id")
    )
    return lookup(files, originals, dedup_keys).select(
        "file_id",
        "file_name",
        "status",
        F.when(is_loadable(), F.size("columns")).alias("column_count"),
        "record_count",
        "short_records",
        "long_records",
        F.nullif("original_id", "file_id").alias("copy_of"),
    )


def schema_drift(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report file counts, header variants, first/last seen and position range per source column."""
    files = Lake(spark, landing_dir, warehouse_dir).landing.deliveries().files()
    headers = files.where(is_extract() & is_loadable()).select(
        F.col("source_name").alias("table_name"),
        "arrived_ts",
        F.posexplode(F.arrays_zip("header", "columns")).alias("place", "field"),
    )
    position = F.col("place") + 1
    column_stats = headers.groupBy(
        "table_name", F.col("field.columns").alias("column_name")
    ).agg(
        F.count_if(position == 1).alias("table_files"),
        F.count("*").alias("column_files"),
        F.count_distinct("field.header").alias("spellings"),
        F.min("arrived_ts").alias("first_seen"),
        F.max("arrived_ts").alias("last_seen"),
        F.min(position).alias("min_position"),
        F.max(position).alias("max_position"),
    )
    # Each file was counted under its first column only, so a sum over the source counts it once.
    source_window = Window.partitionBy("table_name")
    return column_stats.withColumn(
        "table_files", F.sum("table_files").over(source_window)
    )
