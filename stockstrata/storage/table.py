"""Parquet tables updated with the write-audit-publish pattern.

Spark's overwrite mode clears a folder before writing, so a failed write loses the table and a
job can't overwrite a table that it reads. Instead, every write goes to a new folder and is
committed by a small release file that lists the table's folders. Until that file exists, readers
see the previous release. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import time
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import lru_cache
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockstrata.session import default_settings
from stockstrata.storage import catalog
from stockstrata.storage.paths import ManagedFolder, SharedPath

Partition = int | None

_LOAD_PREFIX = "load-id=x"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Opening a small file costs more than writing its data, so AQE must not coalesce a write
# to many small partitions into a single task.
PARTITIONED_WRITE = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}


@dataclass(frozen=True)
class Release:
    """The metadata for one snapshot of a table.

    Attributes:
        schema: The table's columns, in order.
        partition_by: The integer partition column, if any.
        folders: The folder of each partition, relative to the table path. An unpartitioned table
            has a single folder, keyed by ``None``.
        progress: The last committed batch ID for each stream or job that writes to the table.
        published_at: The publish time, in seconds since the epoch.
    """

    schema: StructType
    partition_by: str | None
    folders: Mapping[Partition, str]
    progress: Mapping[str, int] = field(default_factory=dict)
    published_at: float | None = None

    def to_json(self) -> str:
        serialized = {
            "schema": self.schema.jsonValue(),
            "folders": list(self.folders.items()),
        }
        return json.dumps(vars(self) | serialized)

    @classmethod
    def from_json(cls, content: str) -> Release:
        raw = json.loads(content)
        parsed = {
            "schema": StructType.fromJson(raw["schema"]),
            "folders": dict(raw["folders"]),
        }
        return cls(**raw | parsed)


class Table:
    """A warehouse table, registered in the session catalog as ``namespace.name``."""

    def __init__(self, spark: SparkSession, path: SharedPath, namespace: str) -> None:
        self.spark = spark
        self.path = path
        self.name = path.name
        self.namespace = namespace
        self._release_folder = path / "_releases"
        self._own_loads: dict[str, ManagedFolder] = {}
        self._known_releases = 0
        # Folders are immutable once written, so their file listings can be cached.
        self._scan = lru_cache(maxsize=2)(self._list_and_scan)

    @property
    def sql_name(self) -> str:
        """The quoted, qualified table name for use in SQL."""
        return f"{catalog.quoted(self.namespace)}.{catalog.quoted(self.name)}"

    def exists(self) -> bool:
        """Return whether the table has been published."""
        return self._known_releases > 0 or self._count_releases() > 0

    def release(self) -> Release:
        """Return the current release."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self._read_release(self._count_releases())

    def progress(self, writer: str) -> int | None:
        """Return the last batch ID committed by a stream or job, if any."""
        return self.release().progress.get(writer) if self.exists() else None

    def includes(self, writer: str, batch_id: int) -> bool:
        """Return whether a batch is already committed and must be skipped on replay."""
        last_batch_id = self.progress(writer)
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        release: Release | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        release = release or self.release()
        folders = sorted(
            folder
            for value, folder in release.folders.items()
            if partitions is None or value in partitions
        )
        return self._scan(tuple(folders), release.schema, release.partition_by)

    def overwrite(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        progress: Mapping[str, int] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Replace the table's data, schema, partitioning and progress.

        ``rebalance`` shuffles each partition into fewer files; otherwise each task writes its own.
        """
        staged = self.stage(
            _rebalance_partitions(df, partition_by) if rebalance else df, partition_by
        )
        self.publish(replace(staged, progress=progress or {}))

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        progress: Mapping[str, int] | None = None,
        dropping: Collection[Partition] = (),
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df``, without rewriting any other partitions."""
        staged = self.stage(
            _rebalance_partitions(df, partition_by) if rebalance else df, partition_by
        )
        self.publish_partitions(replace(staged, progress=progress or {}), dropping)

    def stage(self, df: DataFrame, partition_by: str | None = None) -> Release:
        """Write ``df`` to a new folder without repartitioning or publishing it."""
        load_folder = ManagedFolder(self.path, _LOAD_PREFIX)
        self._own_loads[load_folder.name] = load_folder
        schema = df.schema.toNullable()
        if partition_by is None:
            df.write.parquet(str(load_folder))
            return Release(schema, None, {None: load_folder.name})
        with default_settings(self.spark, PARTITIONED_WRITE):
            df.write.partitionBy(partition_by).parquet(str(load_folder))
        folders = {
            _parse_partition_value(name): f"{load_folder.name}/{name}"
            for name in load_folder.names()
            if name.startswith(f"{partition_by}=")
        }
        return Release(schema, partition_by, folders)

    def publish(self, release: Release) -> None:
        """Commit a staged release as the table's full contents."""
        release = replace(release, published_at=time.time())
        version = self._count_releases() + 1
        self._release_file(version).create_text(release.to_json())
        self._known_releases = version
        self._declare(release, self._read_release(version - 1) if version > 1 else None)

    def publish_partitions(
        self, staged: Release, dropping: Collection[Partition] = ()
    ) -> None:
        """Drop the partitions in ``dropping``, then add or replace the staged partitions.

        New columns are merged into the schema and are null in older partitions.
        """
        if not self.exists():
            self.publish(staged)
            return
        current = self.release()
        if current.partition_by != staged.partition_by:
            raise ValueError(
                f"{self.sql_name} is not partitioned by {staged.partition_by}"
            )
        columns = {column.name: column for column in current.schema}
        for column in staged.schema:
            if columns.setdefault(column.name, column).dataType != column.dataType:
                raise ValueError(
                    f"column {column.name} of {self.sql_name} would change its type"
                )
        retained = {
            value: folder
            for value, folder in current.folders.items()
            if value not in dropping
        }
        folders = {**retained, **staged.folders}
        progress = {**current.progress, **staged.progress}
        self.publish(
            Release(
                StructType([*columns.values()]), current.partition_by, folders, progress
            )
        )

    def clear(self) -> None:
        """Truncate a partitioned table and delete this run's files. Assumes no other readers."""
        self.publish(replace(self.release(), folders={}))
        while self._own_loads:
            self._own_loads.popitem()[1].remove()

    def register(self) -> None:
        """Register the table in the session catalog for SQL and BI users."""
        self._declare(self.release())

    def expire(self, retention: timedelta) -> dict[str, bool]:
        """Find folders unused for longer than ``retention`` and delete those created by this run.

        This covers superseded folders and orphaned folders from interrupted writes. Returns each
        path and whether it was deleted. Folders from earlier runs are only reported: a job never
        deletes a path that it didn't create.
        """
        cutoff = time.time() - retention.total_seconds()
        releases = [self._read_release(n + 1) for n in range(self._count_releases())]
        superseded = [
            folder
            for old, new in pairwise(releases)
            if new.published_at <= cutoff
            for folder in set(old.folders.values()) - set(new.folders.values())
        ]
        deleted_by_path = {}
        for folder in [*superseded, *self._abandoned_loads(releases, cutoff)]:
            if (self.path / folder).exists():
                load_name, _, partition = folder.partition("/")
                if load_name in self._own_loads:
                    self._own_loads[load_name].remove(partition)
                deleted_by_path[str(self.path / folder)] = load_name in self._own_loads
        return deleted_by_path

    def _abandoned_loads(self, releases: list[Release], cutoff: float) -> list[str]:
        referenced = {
            folder.partition("/")[0]
            for release in releases
            for folder in release.folders.values()
        }
        loads = {name for name in self.path.names() if name.startswith(_LOAD_PREFIX)}
        return [
            load
            for load in loads - referenced
            if (self.path / load).modified_at() <= cutoff
        ]

    def _list_and_scan(
        self, folders: tuple[str, ...], schema: StructType, partition_by: str | None
    ) -> DataFrame:
        paths = [str(self.path / folder) for folder in folders]
        reader = self.spark.read.schema(schema)
        if partition_by is None or not paths:
            return reader.parquet(*paths)
        with default_settings(self.spark, get_listing_settings(self.spark)):
            df = reader.option("basePath", str(self.path)).parquet(*paths)
        return df.select(*map(catalog.quoted, schema.names))

    def _declare(self, release: Release, previous: Release | None = None) -> None:
        """Sync the catalog to a release, updating only the changed partitions where possible."""
        spark = self.spark
        name = self.sql_name
        column = release.partition_by
        locations = self._locations(release)
        previous_layout = previous and (previous.schema, previous.partition_by)
        has_same_layout = column and previous_layout == (release.schema, column)
        if has_same_layout and catalog.get_table_release(spark, name) == str(
            previous.published_at
        ):
            catalog.move_partitions(
                spark, name, column, self._locations(previous), locations
            )
        else:
            catalog.create_namespace(
                spark, self.namespace, str(self.path).rpartition("/")[0]
            )
            location = str(self.path) if column else locations.pop(None)
            catalog.replace_table(spark, name, release.schema, location, column)
            catalog.add_partitions(spark, name, column, locations)
        if column:
            catalog.set_table_release(spark, name, str(release.published_at))

    def _locations(self, release: Release) -> dict[Partition, str]:
        return {
            value: str(self.path / folder) for value, folder in release.folders.items()
        }

    def _count_releases(self) -> int:
        """Count releases by exponential search from the last known one, avoiding a full listing."""
        count, step = self._known_releases, 1
        while step:
            if self._release_file(count + step).exists():
                count, step = count + step, step * 2
            else:
                step //= 2
        self._known_releases = count
        return count

    def _release_file(self, version: int) -> SharedPath:
        return self._release_folder / f"{version:010d}.json"

    def _read_release(self, version: int) -> Release:
        return Release.from_json(self._release_file(version).read_text())


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one partition discovery task per core, not Spark's one per folder."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores)}


def _rebalance_partitions(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance by the partition column to reduce small files and split skewed partitions."""
    return df.hint("rebalance", partition_by) if partition_by else df


def _parse_partition_value(folder_name: str) -> Partition:
    value = folder_name.partition("=")[2]
    return None if value == _NULL_PARTITION else int(value)
