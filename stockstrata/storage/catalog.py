"""DDL helpers that keep the session catalog in sync with the stored tables.

All tables are external, so these statements never modify data files.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_SAFE_NAME_PATTERN = re.compile(r"[a-z0-9][a-z0-9_]{0,99}")
_RELEASE_PROPERTY = "stockstrata.release"


def to_catalog_name(name: str) -> str:
    """Sanitize a table or folder name, adding a hash to altered names to avoid collisions."""
    if _SAFE_NAME_PATTERN.fullmatch(name):
        return name
    slug = re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")[:80]
    return f"{slug or 'unnamed'}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def quoted(identifier: str) -> str:
    """Quote a column or table name."""
    return "`" + identifier.replace("`", "``") + "`"


def _to_sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a layer's namespace if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} LOCATION {_to_sql_string_literal(location)}"
    )


def replace_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    partition_by: str | None,
) -> None:
    """Register a Parquet table, replacing any external table of that name regardless of schema."""
    columns = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
    )
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType == "MANAGED":
            raise ValueError(
                f"{table} is a managed table, and replacing it would delete its files"
            )
        spark.sql(f"DROP TABLE {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet {partition_clause} "
        f"LOCATION {_to_sql_string_literal(location)}"
    )


def add_partitions(
    spark: SparkSession, table: str, column: str, locations: Mapping[int | None, str]
) -> None:
    """Register a table's partitions at the given locations."""
    clauses = [
        f"{_format_partition_spec(column, value)} LOCATION {_to_sql_string_literal(location)}"
        for value, location in locations.items()
    ]
    if clauses:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}")


def move_partitions(
    spark: SparkSession,
    table: str,
    column: str,
    old_locations: Mapping[int | None, str],
    new_locations: Mapping[int | None, str],
) -> None:
    """Update the catalog for only the partitions that were added, removed or relocated."""
    stale_specs = [
        _format_partition_spec(column, value)
        for value, _ in old_locations.items() - new_locations.items()
    ]
    if stale_specs:
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(stale_specs)}")
    add_partitions(
        spark, table, column, dict(new_locations.items() - old_locations.items())
    )


def get_table_release(spark: SparkSession, table: str) -> str | None:
    """Return the table's registered release, or ``None`` if it is not fully registered."""
    if not spark.catalog.tableExists(table):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
        _RELEASE_PROPERTY
    )


def set_table_release(spark: SparkSession, table: str, release: str) -> None:
    """Record the registered release in the table properties."""
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ('{_RELEASE_PROPERTY}' = {_to_sql_string_literal(release)})"
    )


def _format_partition_spec(column: str, value: int | None) -> str:
    return f"PARTITION ({quoted(column)} = {'NULL' if value is None else value})"
