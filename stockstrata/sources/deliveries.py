"""Validation and record parsing for delivered CSV files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstrata.functions import csv_text
from stockstrata.operators.combine import union_by_name
from stockstrata.settings import LOADED_AT
from stockstrata.storage.staging import staged

# Landing folders for the two source systems and the mapping sheets.
EXTRACT_FOLDERS = ("erp", "ibp")
MAPPING_FOLDER = "mapping"
FOLDERS = (*EXTRACT_FOLDERS, MAPPING_FOLDER)

CSV_SUFFIX = ".csv"
LOADABLE = "loadable"
BAD_HEADER = "bad_header"

# Lineage columns added to every record: load timestamp and source file.
AUDIT_COLUMNS = (LOADED_AT, "source_file", "source_file_id")

FILE_COLUMNS = ("file_id", "source_root", "file_name", "arrived_ts")
PACKED_SCHEMA = "file_id bigint, source_root string, file_name string, arrived_ts timestamp, file_text string"


class Deliveries(ABC):
    """A set of delivered files, independent of storage format.

    ``file_filter`` is a predicate on ``source_root`` and ``source_name`` that selects the files.
    """

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one row per file, with ``FILE_COLUMNS`` and the columns added by ``describe``."""

    @abstractmethod
    def lines(self, file_filter: Column, *file_cols: Column | str) -> DataFrame:
        """Return ``file_cols`` and the raw ``line`` for each record in the loadable files."""

    @abstractmethod
    def digests(self) -> DataFrame:
        """Return each ``file_id`` with a content ``digest`` that matches for duplicate files."""

    @abstractmethod
    def by_source(self) -> AbstractContextManager[Deliveries]:
        """Provide the same files in a layout that avoids a full scan when reading one source."""

    def records(
        self, file_filter: Column, column_mapping: Mapping[str, str]
    ) -> DataFrame:
        """Parse the loadable files into records.

        ``column_mapping`` maps each output name to a cleaned column name. Values are strings, or
        null where a file lacks the column. ``AUDIT_COLUMNS`` are appended.
        """
        positions = [
            F.array_position("columns", name).cast("int")
            for name in column_mapping.values()
        ]
        lines_df = self.lines(
            file_filter, F.array(*positions).alias("places"), *audit_columns()
        )
        value_cols = [
            csv_text.get_field_value(F.col("fields"), F.col("places")[index]).alias(
                name
            )
            for index, name in enumerate(column_mapping)
        ]
        fields_df = lines_df.withColumn("fields", csv_text.split_fields(F.col("line")))
        return fields_df.select(*value_cols, *AUDIT_COLUMNS)


def source_name(file_name: Column) -> Column:
    """Return a CSV file's source name: the lowercased file name without its extension."""
    return F.lower(F.left(file_name, F.length(file_name) - len(CSV_SUFFIX)))


def describe(files_df: DataFrame, header_line: Column) -> DataFrame:
    """Add each file's ``source_name``, raw ``header``, cleaned ``columns`` and ``status``."""
    file_name = F.col("file_name")
    columns = F.col("columns")
    has_bad_header = F.array_contains(columns, "") | (
        F.size(F.array_distinct(columns)) < F.size(columns)
    )
    status = (
        F.when(~file_name.endswith(CSV_SUFFIX), "not_csv")
        .when(~csv_text.has_content(header_line), "empty")
        .when(has_bad_header, BAD_HEADER)
        .otherwise(LOADABLE)
    )
    return (
        files_df.withColumn("source_name", source_name(file_name))
        .withColumn(
            "header", F.transform(csv_text.split_fields(header_line), csv_text.unquote)
        )
        .withColumn("columns", F.transform("header", csv_text.clean_column_name))
        .withColumn("status", status)
    )


def is_loadable() -> Column:
    """Return a predicate for CSV files whose cleaned column names are non-empty and unique."""
    return F.col("status") == LOADABLE


def is_extract(source: str | None = None) -> Column:
    """Return a predicate for source system extracts, optionally limited to one source."""
    in_extract_folder = F.col("source_root").isin(*EXTRACT_FOLDERS)
    return (
        in_extract_folder
        if source is None
        else in_extract_folder & (F.col("source_name") == source)
    )


def audit_columns() -> list[Column]:
    """Return the expressions that derive ``AUDIT_COLUMNS`` from ``FILE_COLUMNS``."""
    exprs = (
        F.col("arrived_ts"),
        F.concat_ws("/", "source_root", "file_name"),
        F.col("file_id"),
    )
    return [expr.alias(name) for expr, name in zip(exprs, AUDIT_COLUMNS)]


class PackedDeliveries(Deliveries):
    """Files packed one per row, which avoids the small files problem on object storage."""

    def __init__(self, files_df: DataFrame) -> None:
        self._files = files_df

    @classmethod
    def of(cls, packed_df: DataFrame) -> PackedDeliveries:
        """Create an instance from a DataFrame that matches ``PACKED_SCHEMA``."""
        return cls(describe(packed_df, csv_text.header_line(F.col("file_text"))))

    def files(self) -> DataFrame:
        return self._files.drop("file_text")

    def lines(self, file_filter: Column, *file_cols: Column | str) -> DataFrame:
        files_df = (
            self._files.where(file_filter)
            .where(is_loadable())
            .select(*file_cols, "file_text")
        )
        lines_df = files_df.withColumn(
            "line", F.explode(csv_text.split_body_lines(F.col("file_text")))
        )
        return lines_df.drop("file_text").where(csv_text.has_content(F.col("line")))

    def digests(self) -> DataFrame:
        return self._files.select("file_id", F.sha2("file_text", 256).alias("digest"))

    @contextmanager
    def by_source(self) -> Iterator[PackedDeliveries]:
        """Stage the files sorted by source, so Parquet predicate pushdown skips other sources."""
        with staged(self._files.sortWithinPartitions("source_name")) as staged_df:
            yield PackedDeliveries(staged_df)


class MixedDeliveries(Deliveries):
    """The union of deliveries stored in different formats."""

    def __init__(self, *readers: Deliveries) -> None:
        self._forms = readers

    def files(self) -> DataFrame:
        return union_by_name(reader.files() for reader in self._forms)

    def lines(self, file_filter: Column, *file_cols: Column | str) -> DataFrame:
        return union_by_name(
            reader.lines(file_filter, *file_cols) for reader in self._forms
        )

    def digests(self) -> DataFrame:
        return union_by_name(reader.digests() for reader in self._forms)

    @contextmanager
    def by_source(self) -> Iterator[MixedDeliveries]:
        with ExitStack() as stack:
            yield MixedDeliveries(
                *(stack.enter_context(reader.by_source()) for reader in self._forms)
            )
