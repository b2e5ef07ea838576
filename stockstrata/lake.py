"""Unified read access to all layers, from the landing area to the gold facts."""

from __future__ import annotations

import copy
from collections.abc import Callable, Hashable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.dates import timestamp_literal
from stockstrata.operators.combine import literal_rows, union_by_name
from stockstrata.operators.sizing import tune_for_input_size, task_count
from stockstrata.settings import LOADED_AT, MONTH_KEY, REPORTING_DATE
from stockstrata.sources.definitions import Source, get_sources_in_table
from stockstrata.sources.deliveries import is_extract, is_loadable
from stockstrata.sources.landing import LandingArea
from stockstrata.sources.mapping_sheets import collect_rules_by_source, get_active_rules
from stockstrata.storage.warehouse import Warehouse

if TYPE_CHECKING:
    from stockstrata.gold.model import Dimension, Fact
    from stockstrata.silver.model import CleansedTable, SilverTable

# Audit table that persists the mapping sheet rules alongside the bronze layer.
MAPPING_RULES = "mapping_rules"


class Lake:
    """Entry point for reading any table in the data model.

    Materialized tables are read from the warehouse. Missing tables are derived on the fly from
    the upstream layer, using the same code that materializes them. Every report can therefore run
    on a built warehouse or directly on raw data, computing only the tables it needs.

    Args:
        spark: The Spark session.
        landing_dir: Directory where raw data lands.
        warehouse_dir: Directory of the materialized tables. Defaults to a new, empty one.
        run_date: Snapshot date for current stock and master data.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        warehouse_dir: str | None = None,
        run_date: date = REPORTING_DATE,
    ) -> None:
        self.spark = spark
        self.landing = LandingArea(spark, landing_dir)
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.run_date = run_date
        self._loads: Column | None = None
        self._only_source: Source | None = None
        self._given: dict[Hashable, DataFrame] = {}
        self._plans: dict[Hashable, DataFrame] = {}
        self._mappings: dict[str, dict[str, str]] | None = None

    def building(self) -> AbstractContextManager[None]:
        """Return a context manager that tunes write tasks to the size of the landing area."""
        return tune_for_input_size(self.spark, self.landing.stored_bytes)

    def loaded_before(self, cutoff: datetime) -> Lake:
        """Return a view whose raw and silver tables include only loads before ``cutoff``."""
        return self._only_loads(F.col(LOADED_AT) < timestamp_literal(cutoff))

    def loaded_since(self, cutoff: datetime, only: Source | None = None) -> Lake:
        """Return a view of the loads at or after ``cutoff``, optionally for ``only`` one source."""
        view = self._only_loads(F.col(LOADED_AT) >= timestamp_literal(cutoff))
        view._only_source = only or self._only_source
        return view

    def with_tables(
        self, overrides: Mapping[SilverTable | Dimension, DataFrame]
    ) -> Lake:
        """Return a view that overrides silver tables or dimensions with the given DataFrames."""
        view = copy.copy(self)
        view._given, view._plans = {**self._given, **overrides}, {}
        return view

    def aligned(self, join_keys: Mapping[CleansedTable, Sequence[str]]) -> Lake:
        """Return a view that co-partitions tables for cleansing, each on a subset of its grain.

        A join on those columns can then reuse the single shuffle of the raw rows.
        """
        raw_dfs = {table: self.raw(table.source) for table in join_keys}
        n_tasks = max(map(task_count, raw_dfs.values()))

        def cleanse(table: CleansedTable) -> DataFrame:
            df = raw_dfs[table].repartition(
                n_tasks, *map(table.source.clean, join_keys[table])
            )
            return table.build(df, in_place=True)

        return self.with_tables({table: cleanse(table) for table in join_keys})

    def derives(self, table: SilverTable) -> bool:
        """Return whether reading a silver table requires deriving it from raw rows."""
        is_stored = self._loads is None and self.warehouse.silver[table.name].exists()
        return not is_stored and table not in self._given

    def mappings(self) -> dict[str, dict[str, str]]:
        """Return the business-name-to-column mapping for each source in the mapping sheets."""
        if self._mappings is None:
            rules_table = self.warehouse.audit[MAPPING_RULES]
            if self.landing.has_deliveries():
                self._mappings = collect_rules_by_source(
                    get_active_rules(self.landing.deliveries())
                )
            else:
                self._mappings = (
                    collect_rules_by_source(rules_table.read())
                    if rules_table.exists()
                    else {}
                )
        return self._mappings

    def mapped_columns(self, source: Source, extract: str) -> dict[str, str]:
        """Map a source's columns to those of the named extract, using the mapping sheets."""
        rules = self.mappings().get(extract, {})
        business_names = {
            name: source.business_names.get(name, name) for name in source.columns
        }
        mapped = {
            name: rules.get(business_names[name], rules.get(name))
            for name in source.columns
        }
        return {name: column for name, column in mapped.items() if column}

    def delivered_columns(self, extract: str) -> set[str]:
        """Return the union of the columns across the named extract's CSV files."""
        bronze_table = self.warehouse.bronze[extract]
        if bronze_table.exists():
            return set(bronze_table.release().schema.names)
        loadable_df = (
            self.landing.deliveries().files().where(is_extract(extract) & is_loadable())
        )
        return {
            name
            for (name,) in loadable_df.select(F.explode("columns")).distinct().collect()
        }

    def records(self, extract: str, columns: Sequence[str]) -> DataFrame:
        """Read the given columns and the load time of a CSV extract. Missing columns are null."""
        bronze_table = self.warehouse.bronze[extract]
        column_map = {name: name for name in columns}
        if bronze_table.exists():
            df = bronze_table.read()
        else:
            df = self.landing.deliveries().records(is_extract(extract), column_map)
        missing_columns = dict.fromkeys(
            column_map.keys() - df.columns, F.lit(None).cast("string")
        )
        return df.withColumns(missing_columns).select(*column_map, LOADED_AT)

    def raw(self, source: Source) -> DataFrame:
        """Return all rows of a source as string columns, with their load time."""
        if self._only_source not in (None, source):
            df = literal_rows(self.spark, [], source.schema)
        elif self.landing.has_landed(source):
            df = self.landing.landed(source)
        elif members := get_sources_in_table(source):
            df = union_by_name(
                self._csv(member).withColumn("tabname", F.lit(member.tabname))
                for member in members
            )
        else:
            df = self._csv(source)
        return df if self._loads is None else df.where(self._loads)

    def silver(self, table: SilverTable, *columns: str) -> DataFrame:
        """Return a silver table, optionally selecting only the given columns."""
        silver_table = self.warehouse.silver[table.name]
        if table in self._given:
            return self._given[table].select(*columns or "*")
        if self._loads is None and silver_table.exists():
            return silver_table.read().drop(MONTH_KEY).select(*columns or "*")
        return self._derived(
            (table, columns), lambda: table.build(self.raw(table.source), columns)
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return a dimension, including its unknown member."""
        gold_table = self.warehouse.gold[dimension.name]
        if dimension in self._given:
            return self._given[dimension]
        if gold_table.exists():
            return gold_table.read()
        return self._derived(dimension, lambda: dimension.build(self))

    def fact(
        self,
        fact: Fact,
        dimensions: Sequence[Dimension] | None = None,
        measures: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return a fact, optionally pruned to the given measures and dimensions' surrogate keys."""
        table = self.warehouse.gold[fact.name]
        pruned = fact.narrowed(dimensions, measures)
        return (
            table.read().select(*pruned.schema)
            if table.exists()
            else pruned.build(self)
        )

    def _derived(self, key: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        """Memoize a table's query plan so it is built once for all facts that reference it."""
        if key not in self._plans:
            self._plans[key] = build()
        return self._plans[key]

    def _csv(self, source: Source) -> DataFrame:
        """Read a source's CSV files, resolving export columns by mapping sheet or business name."""
        if not source.is_export:
            return self.records(source.name, list(source.columns))
        mapped = self.mapped_columns(source, source.name)
        available = self.delivered_columns(source.name)
        unmapped = {
            name: name for name in source.columns if name not in mapped.values()
        }
        candidates = {
            name: [
                mapping[name]
                for mapping in (mapped, unmapped)
                if mapping.get(name) in available
            ]
            for name in source.columns
        }
        if available and (
            missing_keys := [name for name in source.grain if not candidates[name]]
        ):
            raise ValueError(
                f"no file of {source.name} has {missing_keys}, by that name or by a sheet"
            )
        df = self.records(
            source.name, [column for cols in candidates.values() for column in cols]
        )
        null_string = F.lit(None).cast("string")
        exprs = (
            F.coalesce(*cols, null_string).alias(name)
            for name, cols in candidates.items()
        )
        return df.select(*exprs, LOADED_AT)

    def _only_loads(self, condition: Column) -> Lake:
        view = copy.copy(self)
        view._loads = condition if self._loads is None else self._loads & condition
        view._given, view._plans = {}, {}
        return view
