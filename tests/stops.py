"""Fault injection helper that fails a job when it publishes a table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from stockstrata.storage.table import Release, Table

FAILURE_POINTS = ("before", "after")


@contextmanager
def stopped(moment: str, table_name: str) -> Iterator[None]:
    """Inject a failure before or after the table's first publish and assert the block raises."""
    original_publish = Table.publish

    def publish_with_failure(table: Table, release: Release) -> None:
        if table.name != table_name or moment == "after":
            original_publish(table, release)
        if table.name == table_name:
            raise RuntimeError("stopped by the test")

    with patch.object(Table, "publish", publish_with_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
