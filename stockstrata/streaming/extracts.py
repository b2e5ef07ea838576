"""Incremental, append-only ingestion of packed and plain CSV files.

Spark's file source skips empty and hidden files, so each run lists the landing folders and appends
new entries to a queue in the warehouse. The stream reads from that queue.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.bronze.audit import summarize_files
from stockstrata.bronze.ingest import source_columns, source_records
from stockstrata.functions.measures import zero_if_null
from stockstrata.lake import Lake
from stockstrata.operators.combine import literal_rows, union_by_name
from stockstrata.session import default_settings, run_concurrently
from stockstrata.sources.csv_folders import ENTRY_SCHEMA, CsvFolders, list_entries
from stockstrata.sources.deliveries import (
    AUDIT_COLUMNS,
    FOLDERS,
    PACKED_SCHEMA,
    Deliveries,
    PackedDeliveries,
    is_extract,
    is_loadable,
    source_name,
)
from stockstrata.sources.landing import PACKED_TABLE
from stockstrata.storage.batches import LOAD_BATCH, append_batch
from stockstrata.storage.paths import ListingEntry
from stockstrata.storage.staging import staged
from stockstrata.storage.warehouse import Layer
from stockstrata.streaming.runner import MAX_BATCH_BYTES, run_available_now

logger = logging.getLogger(__name__)

# Maximum plain files per micro-batch, which also bounds the paths collected to the driver.
BATCH_FILES = 10_000
ARRIVED_FILES = "arrived_files"

_PACKED_STREAM = "extracts"
_FOLDER_STREAM = "folders"
# Spark's default 4 MB open cost would produce one task and one bronze file per 32 small files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}
_REPORT_SCHEMA = (
    "file_id bigint, table_name string, record_count bigint, filled_count bigint"
)


def append_extracts(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Append each packed or plain file received since the last run to bronze exactly once.

    Returns the record count and non-null value count of every file stored in bronze.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    if not lake.landing.has_deliveries():
        raise FileNotFoundError(
            f"{landing_dir} holds neither packed nor plain CSV files"
        )
    if lake.landing.has_packed_files():
        files = lake.landing.stream(PACKED_TABLE, PACKED_SCHEMA, batch_bytes)
        run_available_now(
            lake, _PACKED_STREAM, files, partial(_append_packed_files, lake)
        )
    if folders := lake.landing.plain_folders():
        _stream_folders(lake, folders, BATCH_FILES)
    return _build_ingestion_report(lake.warehouse.bronze)


def ingest_folders(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    folders: Sequence[str] = FOLDERS,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Append new plain files from the given landing folders to bronze and audit every file.

    Files are identified by path, size and modification time, so they should be published with an
    atomic rename. Only source system folders are loaded, but every file gets a row in the audit
    table ``arrived_files``. Returns those rows with counts of stored records and non-null values.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    _stream_folders(lake, folders, batch_files)
    stored_counts = _build_ingestion_report(lake.warehouse.bronze).withColumnRenamed(
        "record_count", "stored"
    )
    files = lake.warehouse.audit[ARRIVED_FILES].read()
    return files.join(stored_counts, "file_id", "left").select(
        "path",
        "file_name",
        "status",
        F.when(is_extract() & is_loadable(), F.col("source_name")).alias("table_name"),
        zero_if_null("stored").alias("stored_records"),
        zero_if_null("filled_count").alias("filled_count"),
        "short_records",
        "long_records",
    )


def _stream_folders(lake: Lake, folders: Sequence[str], batch_files: int) -> None:
    spark = lake.spark
    queue = lake.warehouse.path / "_streams" / "arrivals"
    listing = list_entries(spark, lake.landing.path.absolute(), folders)
    queued_entries = spark.read.schema(ENTRY_SCHEMA).parquet(
        *[str(queue)] * queue.exists()
    )
    with staged(listing.subtract(queued_entries)) as new_entries:
        if not queue.exists() or not new_entries.isEmpty():
            writer = new_entries.hint("rebalance").write.option(
                "maxRecordsPerFile", batch_files
            )
            writer.mode("append").parquet(str(queue))
    reader = spark.readStream.option("maxFilesPerTrigger", 1).schema(ENTRY_SCHEMA)
    run_available_now(
        lake,
        _FOLDER_STREAM,
        reader.parquet(str(queue)),
        partial(_append_plain_files, lake),
    )


def _append_plain_files(lake: Lake, arrivals: DataFrame, batch_id: int) -> None:
    root, entries = lake.landing.path.absolute(), []
    for entry in (ListingEntry(*row) for row in arrivals.collect()):
        if root.entry(entry.path) == entry:
            entries.append(entry)
        else:
            logger.warning(
                "%s was replaced or removed before it could be loaded", entry.path
            )
    files = CsvFolders.of(lake.spark, root, entries)
    with files.by_source() as deliveries, default_settings(
        lake.spark, _SMALL_FILE_SETTINGS
    ):
        _append_records(lake.warehouse.bronze, deliveries, _FOLDER_STREAM, batch_id)
        audit_table = lake.warehouse.audit[ARRIVED_FILES]
        append_batch(audit_table, summarize_files(deliveries), _FOLDER_STREAM, batch_id)


def _append_packed_files(lake: Lake, files: DataFrame, batch_id: int) -> None:
    with PackedDeliveries.of(files).by_source() as deliveries:
        _append_records(lake.warehouse.bronze, deliveries, _PACKED_STREAM, batch_id)


def _append_records(
    bronze: Layer, deliveries: Deliveries, stream_name: str, batch_id: int
) -> None:
    """Append records to each source's bronze table. New columns are null in existing records."""
    schemas = source_columns(deliveries)

    def append_source(source: str) -> None:
        records = source_records(deliveries, source, schemas[source])
        append_batch(bronze[source], records, stream_name, batch_id)

    run_concurrently(bronze.spark, append_source, schemas)


def _build_ingestion_report(bronze: Layer) -> DataFrame:
    reports = [_count_records_by_file(table.read()) for table in bronze.tables()]
    return union_by_name(reports or [literal_rows(bronze.spark, [], _REPORT_SCHEMA)])


def _count_records_by_file(records: DataFrame) -> DataFrame:
    data_columns = [
        name for name in records.columns if name not in (*AUDIT_COLUMNS, LOAD_BATCH)
    ]
    file_counts = records.groupBy("source_file_id", "source_file").agg(
        F.count("*").alias("record_count"),
        F.array(*map(F.count, data_columns)).alias("filled_by_column"),
    )
    non_null_count = F.aggregate(
        "filled_by_column", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return file_counts.select(
        F.col("source_file_id").alias("file_id"),
        source_name(F.split("source_file", "/", 2)[1]).alias("table_name"),
        "record_count",
        non_null_count.alias("filled_count"),
    )
