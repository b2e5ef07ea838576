"""The warehouse: a directory with one table namespace per layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockstrata.operators.combine import literal_rows
from stockstrata.storage.catalog import to_catalog_name
from stockstrata.storage.paths import SharedPath
from stockstrata.storage.staging import new_scratch_folder
from stockstrata.storage.table import Table

_DESCRIPTION_SCHEMA = "table_name string, position int, column_name string, data_type string, is_partition boolean"


class Layer:
    """The tables in one warehouse layer, indexed by name."""

    def __init__(self, spark: SparkSession, path: SharedPath, namespace: str) -> None:
        self.spark = spark
        self.path = path
        self.name = path.name
        self.namespace = namespace
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        name = to_catalog_name(name)
        return self._tables.setdefault(
            name, Table(self.spark, self.path / name, self.namespace)
        )

    def tables(self) -> list[Table]:
        """Return the published tables."""
        return [self[name] for name in self.path.names() if self[name].exists()]

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        self[name].overwrite(df, partition_by)
        return self[name].read()

    def describe(self) -> DataFrame:
        """List the columns of every table, with their data types and partition flags."""
        releases = {table.name: table.release() for table in self.tables()}
        columns = [
            (
                name,
                position,
                field.name,
                field.dataType.simpleString(),
                field.name == release.partition_by,
            )
            for name, release in releases.items()
            for position, field in enumerate(release.schema, start=1)
        ]
        return literal_rows(self.spark, columns, _DESCRIPTION_SCHEMA)


class Warehouse:
    """Layered storage for the tables that jobs write.

    Namespaces are prefixed with the directory name: the gold tables under ``/data/supply`` are
    ``supply_gold.*`` in SQL. Without a path, the warehouse uses a new directory under the cluster's
    shared checkpoint directory, so one-off runs are isolated.

    Attributes:
        bronze: Raw CSV records as strings.
        mapped: Planning exports mapped to their business names.
        silver: Cleansed tables.
        gold: Dimensions and facts.
        replay: Tables rebuilt as of an earlier load time.
        audit: Findings and reports that jobs write alongside their results.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        root = (
            SharedPath(spark, path) if path else new_scratch_folder(spark, "warehouse")
        )
        self.spark = spark
        self.path = root.absolute()
        self.bronze = self._layer("bronze")
        self.mapped = self._layer("mapped")
        self.silver = self._layer("silver")
        self.gold = self._layer("gold")
        self.replay = self._layer("replay")
        self.audit = self._layer("audit")

    @property
    def layers(self) -> tuple[Layer, ...]:
        """All layers, starting with bronze."""
        return self.bronze, self.mapped, self.silver, self.gold, self.replay, self.audit

    def register(self) -> None:
        """Register all stored tables in the catalog, for sessions with no persistent metastore."""
        for layer in self.layers:
            for table in layer.tables():
                table.register()

    def _layer(self, name: str) -> Layer:
        return Layer(
            self.spark, self.path / name, f"{to_catalog_name(self.path.name)}_{name}"
        )
