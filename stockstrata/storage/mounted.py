"""Directory listing for mounted file systems, usable in tasks without the Hadoop client.

Entries are tuples with the fields of ``paths.ListingEntry`` and match Hadoop's listing results.
"""

from __future__ import annotations

import os
import stat
import sys
from collections.abc import Iterator

from pyspark import cloudpickle


def entry(root: str, path: str) -> tuple | None:
    """Return the entry for a path relative to ``root``, or ``None`` if it does not exist."""
    try:
        status = os.stat(f"{root}/{path}")
    except (FileNotFoundError, NotADirectoryError):
        return None
    if stat.S_ISDIR(status.st_mode):
        return path, 0, 0, True
    return path, status.st_size, status.st_mtime_ns // 1_000_000, False


def children(root: str, folder: str) -> Iterator[tuple]:
    """Yield a folder's direct children, excluding Hadoop checksum files."""
    if not os.path.isdir(f"{root}/{folder}"):
        return
    with os.scandir(f"{root}/{folder}") as items:
        for item in items:
            is_checksum = item.name.startswith(".") and item.name.endswith(".crc")
            if not is_checksum and (
                child := entry(root, f"{folder}/{item.name}".lstrip("/"))
            ):
                yield child


def entered(root: str, found: tuple, deep: bool = True) -> Iterator[tuple]:
    """Yield a non-hidden folder's contents (recursively if ``deep``), or any other entry as is."""
    path, _, _, is_folder = found
    if not is_folder or os.path.basename(path).startswith(("_", ".")):
        yield found
        return
    for child in children(root, path):
        yield from entered(root, child) if deep else [child]


# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
