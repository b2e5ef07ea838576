"""Paths on any file system that Spark can access: HDFS, object stores or local disk."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

from stockstrata.storage import mounted

_LEADING_BYTES = 4096


class ListingEntry(NamedTuple):
    """A directory listing entry, with a relative path and a modification time in milliseconds."""

    path: str
    size: int
    modified_ms: int
    is_folder: bool


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip a file or folder because of its name."""
    return path.rpartition("/")[2].startswith(("_", "."))


class SharedPath:
    """A thin wrapper around Hadoop's FileSystem API for the metadata operations that jobs need."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @property
    def mounted_at(self) -> str | None:
        """The OS path of a fully qualified ``file:`` path, or ``None``. Used to avoid JVM calls."""
        return (
            self._text.removeprefix("file:")
            if re.match("file:/[^/]", self._text)
            else None
        )

    def absolute(self) -> SharedPath:
        """Return the fully qualified path, including its scheme."""
        return SharedPath(
            self._spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names in the folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._path)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(path.getName() for path in paths)

    def walk(self, folder: str = "") -> Iterator[ListingEntry]:
        """Recursively yield the files and hidden folders under this path or the given subfolder.

        Hidden folders aren't traversed, because writers use them for in-progress files.
        """
        folder_path = self / folder
        if not folder_path.exists():
            return
        statuses = self._file_system.listStatusIterator(folder_path._path)
        while statuses.hasNext():
            status = statuses.next()
            entry = _entry(f"{folder}/{status.getPath().getName()}".lstrip("/"), status)
            if entry.is_folder and not is_hidden(entry.path):
                yield from self.walk(entry.path)
            else:
                yield entry

    def entry(self, path: str) -> ListingEntry | None:
        """Return the listing entry for a relative path, or ``None`` if it does not exist."""
        if self.mounted_at:
            raw_entry = mounted.entry(self.mounted_at, path)
            return raw_entry and ListingEntry(*raw_entry)
        child = self / path
        if not child.exists():
            return None
        return _entry(path, self._file_system.getFileStatus(child._path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def uri(self) -> str:
        """Return the path as a URI, with special characters escaped."""
        return self._path.toUri().toString()

    def lines(self) -> Iterator[str]:
        """Lazily yield a file's lines, decompressing it if needed."""
        if self.mounted_at and self.name.endswith(".csv"):
            with open(
                self.mounted_at, encoding="utf-8", errors="replace", newline="\n"
            ) as file:
                yield from (re.sub(r"\r?\n\Z", "", line) for line in file)
            return
        hadoop_conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        stream = self._file_system.open(self._path)
        try:
            if not self.name.endswith(".csv"):
                factory = self._java_class(
                    "org.apache.hadoop.io.compress.CompressionCodecFactory"
                )
                codec = factory(hadoop_conf).getCodec(self._path)
                stream = codec.createInputStream(stream) if codec else stream
            buffer = b""
            while chunk := stream.readNBytes(max(_LEADING_BYTES, len(buffer))):
                *raw_lines, buffer = (buffer + chunk).split(b"\n")
                yield from (
                    line.removesuffix(b"\r").decode(errors="replace")
                    for line in raw_lines
                )
            yield buffer.decode(errors="replace")
        finally:
            stream.close()

    def modified_at(self) -> float:
        """Return the modification time, in seconds since the epoch."""
        return self._file_system.getFileStatus(self._path).getModificationTime() / 1000

    def read_text(self) -> str:
        """Return the content of a small file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, content: str) -> None:
        """Create a small UTF-8 text file, with the same guarantees as ``create_bytes``."""
        self.create_bytes(content.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file. The file must not already exist."""
        temp_path = SharedPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path._path, self._path):
            raise FileExistsError(self._text)

    @cached_property
    def _path(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(
            self._spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _java_class(self, name: str):
        return getattr(self._spark.sparkContext._jvm, name)


def _entry(path: str, status) -> ListingEntry:
    if status.isDirectory():
        return ListingEntry(path, 0, 0, True)
    return ListingEntry(path, status.getLen(), status.getModificationTime(), False)


class ManagedFolder(SharedPath):
    """A new, randomly named folder. This is the only path type that supports deletion."""

    def __init__(self, parent: SharedPath, prefix: str) -> None:
        super().__init__(parent._spark, f"{parent}/{prefix}{uuid.uuid4().hex[:16]}")

    def remove(self, child: str = "") -> None:
        """Recursively delete the folder or one of its subfolders."""
        self._file_system.delete((self / child)._path, True)
