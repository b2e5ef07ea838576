"""Helpers for collecting job results and comparing them with reference SQL run in DuckDB."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.landing import SCHEMAS

_DATE_KEYS = ("date_key", "snapshot_key")


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps as naive UTC."""
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, landing_dir: str) -> tuple[list[str], list[dict]]:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            path = Path(landing_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        result = connection.sql(sql)
        return result.columns, [
            dict(zip(result.columns, row)) for row in result.fetchall()
        ]


def assert_matches_sql(df: DataFrame, sql: str, landing_dir: str) -> None:
    columns, expected = run_sql(sql, landing_dir)
    assert df.columns == columns
    assert_same_rows(collect_dicts(df), expected)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly.

    Surrogate key values may differ, but must map one-to-one.
    """
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    key_pairs = set()
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        for name, value in expected_row.items():
            if _is_surrogate_key(name) and value not in (None, -1):
                matches = actual_row[name] is not None and actual_row[name] > 0
                key_pairs.add(((name, actual_row[name]), (name, value)))
            elif isinstance(value, float) and actual_row[name] is not None:
                matches = math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=1e-9
                )
            else:
                matches = actual_row[name] == value
            assert matches, f"{name} differs:\n{actual_row}\n{expected_row}"
    assert len(key_pairs) == len(
        {actual_key for actual_key, _ in key_pairs}
    ), "two members share a key"
    assert len(key_pairs) == len(
        {expected_key for _, expected_key in key_pairs}
    ), "a member has two keys"


def _is_surrogate_key(name: str) -> bool:
    return name.endswith("_key") and name not in (*_DATE_KEYS, "min_key", "max_key")


def _row_sort_key(row: dict) -> list[tuple]:
    values = [value for name, value in row.items() if not _is_surrogate_key(name)]
    return [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in values
    ]
