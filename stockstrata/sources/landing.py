"""Access to the landing area, the folder where raw data arrives."""

from __future__ import annotations

from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.sources.csv_folders import CsvFolders
from stockstrata.sources.definitions import LANDED_TABLES, Source
from stockstrata.sources.deliveries import (
    FOLDERS,
    PACKED_SCHEMA,
    Deliveries,
    MixedDeliveries,
    PackedDeliveries,
)
from stockstrata.storage.paths import SharedPath

PACKED_TABLE = "extract_files"


class LandingArea:
    """Reader for a landing area, which may contain any of the following:

    * ``<table>.parquet``, raw tables that have already been landed;
    * ``extract_files.parquet``, CSV files packed one per row;
    * ``erp/``, ``ibp/`` and ``mapping/``, plain CSV files at any depth.
      A large extract may be a ``<name>.csv/`` folder of part files, each with its own header.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = SharedPath(spark, path)
        self._scans: dict[str, DataFrame] = {}
        self._deliveries: Deliveries | None = None

    def has_landed(self, source: Source) -> bool:
        """Return whether a source exists as a Parquet table."""
        return source.landed_in is not None and self._table(source.landed_in).exists()

    def landed(self, source: Source) -> DataFrame:
        """Return the raw rows of a landed source."""
        df = self._scan(source.landed_in, source.schema)
        if source.name == source.landed_in:
            return df
        return df.where(F.col("tabname") == source.tabname)

    def has_packed_files(self) -> bool:
        """Return whether the table of packed CSV files exists."""
        return self._table(PACKED_TABLE).exists()

    def has_deliveries(self) -> bool:
        """Return whether the landing area contains packed or plain CSV deliveries."""
        return self.has_packed_files() or bool(self.plain_folders())

    def plain_folders(self) -> list[str]:
        """Return the names of the non-empty plain CSV folders."""
        return [name for name in FOLDERS if next(self.path.walk(name), None)]

    def deliveries(self) -> Deliveries:
        """Return the packed and plain CSV deliveries, cached on the first call."""
        if self._deliveries is None:
            readers: list[Deliveries] = []
            if self.has_packed_files():
                readers.append(
                    PackedDeliveries.of(self._scan(PACKED_TABLE, PACKED_SCHEMA))
                )
            if folders := self.plain_folders():
                readers.append(
                    CsvFolders.in_folders(self.spark, self.path.absolute(), folders)
                )
            if not readers:
                raise FileNotFoundError(
                    f"{self.path} holds neither packed nor plain CSV files"
                )
            self._deliveries = MixedDeliveries(*readers)
        return self._deliveries

    @cached_property
    def stored_bytes(self) -> int:
        """The total size in bytes of the landed tables and delivered files."""
        tables = [PACKED_TABLE, *(table.name for table in LANDED_TABLES)]
        paths = [*map(self._table, tables), *(self.path / name for name in FOLDERS)]
        return sum(path.size() for path in paths if path.exists())

    def fingerprint(self) -> str:
        """Return a digest that changes whenever a file is added, replaced or removed."""
        digests = (sha256(repr(entry).encode()).digest() for entry in self.path.walk())
        return f"{sum(map(int.from_bytes, digests)):x}"

    def stream(self, table: str, schema: str, max_bytes_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame that reads a Parquet table's files as they arrive."""
        # The file source only accepts folders, but a glob can match a folder or a single file.
        pattern = f"{self.path}/{{{table}.parquet}}"
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
        # The default maxFileAge skips files a week older than the newest, which drops backfills.
        return reader.option("maxFileAge", "36500d").schema(schema).parquet(pattern)

    def _scan(self, table: str, schema: str) -> DataFrame:
        """Read a table, caching its file listing so all steps of a job see the same snapshot."""
        if table not in self._scans:
            df = self.spark.read.schema(schema).parquet(str(self._table(table)))
            self._scans.setdefault(table, df)
        return self._scans[table]

    def _table(self, name: str) -> SharedPath:
        return self.path / f"{name}.parquet"
