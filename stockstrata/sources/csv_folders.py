"""Reader for deliveries of plain, potentially very large files in the landing directories.

Spark's file listing skips empty files and those whose name starts with an underscore or a dot, and
its readers can't stop after a header. File names and headers are therefore read directly from the
file system as metadata. Records are then read in one pass, with large files split across tasks.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions import csv_text
from stockstrata.operators.combine import union_by_name
from stockstrata.operators.lookup import lookup
from stockstrata.session import default_settings
from stockstrata.sources.deliveries import (
    CSV_SUFFIX,
    Deliveries,
    describe,
    is_loadable,
    source_name,
)
from stockstrata.storage import mounted
from stockstrata.storage.paths import ListingEntry, SharedPath, is_hidden
from stockstrata.storage.staging import staged
from stockstrata.storage.table import get_listing_settings

ENTRY_SCHEMA = "path string, size bigint, modified_ms bigint, is_folder boolean"

# A non-hidden part file in a ``<name>.csv`` directory uses the directory name as its file name.
_FILE_NAME_PATTERN = r"/([^/]*\.csv(?=/[^/_.][^/]*$)|[^/]*$)"
# Use Unicode noncharacters as delimiter and quote so the reader skips headers but not splits lines.
_WHOLE_LINE_READ_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "sep": "\ufdd0",
    "quote": "\ufdd1",
}
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_MAX_OPEN_FILES = 16
# Number of directory levels to repartition before each task lists its subtrees recursively.
_DISTRIBUTED_LISTING_LEVELS = 2
_MAX_BROADCAST_FILES = 50_000


@dataclass(frozen=True, eq=False)
class CsvFolders(Deliveries):
    """Deliveries stored as plain files.

    Attributes:
        listed: The file listing, with the standard metadata columns and each landing ``path``.
        visible: The ``path``, name columns and ``line`` of records in files that Spark discovers.
        hidden: The ``path`` and ``line`` of records in hidden files.
        is_short_list: Whether the listing is small enough to broadcast to avoid shuffling lines.
    """

    listed: DataFrame
    visible: DataFrame
    hidden: DataFrame
    is_short_list: bool

    @classmethod
    def in_folders(
        cls, spark: SparkSession, root: SharedPath, folders: Sequence[str]
    ) -> CsvFolders:
        """Create a reader for all files in ``folders`` under the fully qualified path ``root``."""
        entries = [entry for name in folders for entry in root.walk(name)]
        return cls.of(spark, root, entries, folders)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        root: SharedPath,
        entries: Sequence[ListingEntry],
        folders: Sequence[str] = (),
    ) -> CsvFolders:
        """Create a reader for the given entries under ``root``.

        If the entries are the full contents of some directories, pass ``folders`` to scan those.
        """
        with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
            headers = list(pool.map(partial(_read_header_line, root), entries))
        non_empty_paths = [
            entry.path for entry, header in zip(entries, headers) if header
        ]
        visible_paths = folders or [
            path for path in non_empty_paths if not is_hidden(path)
        ]
        hidden_paths = [path for path in non_empty_paths if is_hidden(path)]

        file_rows = [(*entry, header) for entry, header in zip(entries, headers)]
        files_df = spark.createDataFrame(
            file_rows, f"{ENTRY_SCHEMA}, header_line string"
        )
        metadata = {
            "file_id": F.xxhash64(*ListingEntry._fields),
            "arrived_ts": F.timestamp_millis("modified_ms"),
        }
        files_df = describe(
            _with_file_names(files_df).withColumns(metadata), F.col("header_line")
        )
        status = F.when(F.col("is_folder"), "hidden_folder").otherwise(F.col("status"))
        return cls(
            files_df.withColumn("status", status).drop("modified_ms", "is_folder"),
            _read_visible_lines(spark, root, visible_paths),
            _read_hidden_lines(spark, root, hidden_paths),
            is_short_list=len(entries) <= _MAX_BROADCAST_FILES,
        )

    def files(self) -> DataFrame:
        return self.listed

    def lines(self, file_filter: Column, *file_columns: Column | str) -> DataFrame:
        # Filter on path-derived columns so the scan can prune files without opening them.
        csv_filter = file_filter & F.col("file_name").endswith(CSV_SUFFIX)
        lines_df = union_by_name(
            [self.visible.where(csv_filter).select("path", "line"), self.hidden]
        )
        files_df = self.listed.where(file_filter & is_loadable()).select(
            "path", *file_columns
        )
        files_df = F.broadcast(files_df) if self.is_short_list else files_df
        lines_df = lookup(lines_df, files_df, ["path"], how="inner")
        line = F.col("line")
        trimmed_line = F.when(
            line.endswith("\r"), F.left(line, F.length(line) - 1)
        ).otherwise(line)
        records_df = lines_df.where(csv_text.has_content(line))
        return records_df.select(*files_df.columns[1:], trimmed_line.alias("line"))

    def digests(self) -> DataFrame:
        """Compute a digest for each file from its size, header and records.

        The digest ignores record order, since a file may be split across tasks. Files that can't
        be loaded aren't read, so they have no digest unless they are empty.
        """
        hash_sum = F.sum(F.xxhash64("line").cast("decimal(38,0)")).alias("records")
        hashes_df = self.lines(F.lit(True), "file_id").groupBy("file_id").agg(hash_sum)
        files_df = self.listed.where(is_loadable() | (F.col("size") == 0))
        digest = F.concat_ws(":", "size", "records", "header_line").alias("digest")
        return files_df.join(hashes_df, "file_id", "left").select("file_id", digest)

    @contextmanager
    def by_source(self) -> Iterator[CsvFolders]:
        """Stage the file listing so that it is sent to the cluster only once."""
        with staged(self.listed) as files_df:
            yield replace(self, listed=files_df)


def list_entries(
    spark: SparkSession, root: SharedPath, folders: Sequence[str]
) -> DataFrame:
    """List entries in ``folders`` under a fully qualified ``root``, on executors if mounted."""
    if not (mount_path := root.mounted_at):
        entries = [entry for name in folders for entry in root.walk(name)]
        return spark.createDataFrame(entries, ENTRY_SCHEMA)
    sc = spark.sparkContext
    entries_rdd = sc.parallelize(folders, len(folders) or 1).flatMap(
        partial(mounted.children, mount_path)
    )
    for level in range(1, _DISTRIBUTED_LISTING_LEVELS + 1):
        expand_entry = partial(
            mounted.entered, mount_path, deep=level == _DISTRIBUTED_LISTING_LEVELS
        )
        entries_rdd = entries_rdd.repartition(sc.defaultParallelism).flatMap(
            expand_entry
        )
    return spark.createDataFrame(entries_rdd, ENTRY_SCHEMA)


def _read_header_line(root: SharedPath, entry: ListingEntry) -> str:
    """Return the first non-blank line of a CSV file, or an empty string if there is none."""
    if not entry.size or not re.search(_FILE_NAME_PATTERN, entry.path)[1].endswith(
        CSV_SUFFIX
    ):
        return ""
    with closing((root / entry.path).lines()) as lines:
        for index, line in enumerate(lines):
            line = line if index else line.removeprefix(csv_text.BYTE_ORDER_MARK)
            if re.search(r"\S", line, re.ASCII):
                return line
    return ""


def _with_file_names(df: DataFrame) -> DataFrame:
    name = F.regexp_extract("path", _FILE_NAME_PATTERN, 1)
    root = F.substring_index("path", "/", 1)
    name_columns = {
        "source_root": root,
        "file_name": name,
        "source_name": source_name(name),
    }
    return df.withColumns(name_columns)


def _read_visible_lines(
    spark: SparkSession, root: SharedPath, paths: Sequence[str]
) -> DataFrame:
    """Read lines from non-hidden files, adding the same columns as ``_with_file_names``.

    Spark evaluates these columns for every line, so they avoid regular expressions.
    """
    patterns = [_GLOB_CHARACTER.sub(r"\\\g<0>", str(root / path)) for path in paths]
    uri = F.col("_metadata.file_path")
    depth = str(root).count("/") + 1
    path = F.substr(uri, F.length(F.substring_index(uri, "/", depth)) + 2)
    source_root = F.substring_index(F.substring_index(uri, "/", depth + 1), "/", -1)
    folder = F.substring_index(F.substring_index(uri, "/", -2), "/", 1)
    name = F.when(folder.endswith(CSV_SUFFIX), folder).otherwise(
        F.col("_metadata.file_name")
    )
    encoded_parts = {"path": path, "source_root": source_root, "file_name": name}
    lines_df = _scan(
        spark,
        patterns,
        *(_decode_path_part(part).alias(key) for key, part in encoded_parts.items()),
    )
    return lines_df.withColumn("source_name", source_name(F.col("file_name")))


def _decode_path_part(part: Column) -> Column:
    decoded = F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))
    return F.when(F.col("_metadata.file_path").contains("%"), decoded).otherwise(part)


def _read_hidden_lines(
    spark: SparkSession, root: SharedPath, paths: Sequence[str]
) -> DataFrame:
    """Read hidden files through a Hadoop ViewFs mount table that gives each a numeric alias."""
    mount_table = uuid.uuid4().hex
    link_prefix = f"fs.viewfs.mounttable.{mount_table}.link."
    link_options = {
        f"{link_prefix}/{n}": (root / path).uri() for n, path in enumerate(paths)
    }
    file_index = F.col("_metadata.file_name").cast("int")
    path = F.lit(list(paths)).cast("array<string>")[file_index]
    patterns = [f"viewfs://{mount_table}/{n}" for n in range(len(paths))]
    return _scan(spark, patterns, path.alias("path"), **link_options)


def _scan(
    spark: SparkSession, patterns: list[str], *file_columns: Column, **options: str
) -> DataFrame:
    reader = spark.read.options(
        recursiveFileLookup=True, **_WHOLE_LINE_READ_OPTIONS, **options
    )
    with default_settings(spark, get_listing_settings(spark)):
        lines_df = (
            reader.schema("line string").csv(patterns).select(*file_columns, "line")
        )
    return lines_df if patterns else lines_df.limit(0)
