"""Helpers for incrementally building small landing areas in tests."""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stockstrata.sources.definitions import LANDED_TABLES, MARM, TCURR

_UTC_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
SCHEMAS = {
    table.name: pa.schema(
        {
            **dict.fromkeys(table.columns, pa.string()),
            "ingestion_ts": _UTC_TIMESTAMP_TYPE,
        }
    )
    for table in (*LANDED_TABLES, TCURR, MARM)
}
SCHEMAS["extract_files"] = pa.schema(
    {
        "file_id": pa.int64(),
        "source_root": pa.string(),
        "file_name": pa.string(),
        "arrived_ts": _UTC_TIMESTAMP_TYPE,
        "file_text": pa.string(),
    }
)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def material(number: object) -> str:
    return str(number).zfill(18)


def write_plain_files(root: Path, contents_by_path: dict[str, str]) -> str:
    """Create a landing area of plain files from a mapping of relative paths to contents."""
    for relative_path, text in contents_by_path.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(text.encode())
    return str(root)


class LandingBuilder:
    """Builder for a landing area, initialized with every table present and empty."""

    def __init__(self, path: Path) -> None:
        self.path = path
        self.dir = str(path)
        self._numbers = count(1)
        for table in SCHEMAS:
            (path / f"{table}.parquet").mkdir(parents=True)
            self.add(table)

    def add(self, table: str, *rows: dict, loaded: str = "2025-06-01") -> None:
        """Append rows to a table as a new Parquet file. Omitted source columns are null."""
        timestamped_rows = [{"ingestion_ts": parse_utc(loaded), **row} for row in rows]
        file_path = (
            self.path / f"{table}.parquet" / f"load-{next(self._numbers):04d}.parquet"
        )
        pq.write_table(
            pa.Table.from_pylist(timestamped_rows, SCHEMAS[table]), file_path
        )

    def deliver(
        self, name: str, text: str, folder: str = "erp", arrived: str = "2025-06-01"
    ) -> int:
        """Add one file as a row in ``extract_files`` and return its ID."""
        file_id = next(self._numbers)
        values = (file_id, folder, name, parse_utc(arrived), text)
        self.add("extract_files", dict(zip(SCHEMAS["extract_files"].names, values)))
        return file_id
