"""Dimension and fact models, including surrogate key generation and lookup."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstrata.functions.cleaning import with_pushdown_barrier
from stockstrata.functions.measures import any_null, zero_if_null
from stockstrata.lake import Lake
from stockstrata.operators.combine import literal_rows
from stockstrata.operators.keys import with_surrogate_key
from stockstrata.operators.lookup import lookup
from stockstrata.operators.sizing import (
    fits_broadcast,
    input_bytes,
    is_large,
    task_count,
)
from stockstrata.settings import UNKNOWN_CODE, UNKNOWN_KEY
from stockstrata.silver.model import CleansedTable, SilverTable

DATE_KEY = "date_key"
STOCK_VALUE = "total_stock_value"


@dataclass(frozen=True, eq=False)
class Dimension:
    """A conformed dimension.

    Attributes:
        name: The table name.
        key: The surrogate key column.
        natural_key: The columns that identify a member. Every fact uses the same column names.
        members: Returns one row per member, with the natural key and any attributes.
        parents: The dimensions that this dimension references.
        unknown: Overrides for the unknown member's defaults of -1 keys, ``UNKNOWN`` codes and
            null attributes.
        always_matches_unknown: Whether a natural key equal to the unknown member's resolves to
            that member even if the dimension's source doesn't contain the key.
    """

    name: str
    key: str
    natural_key: tuple[str, ...]
    members: Callable[[Lake], DataFrame]
    parents: tuple[Dimension, ...] = ()
    unknown: Mapping[str, object] = field(default_factory=dict)
    always_matches_unknown: bool = True

    def build(self, lake: Lake) -> DataFrame:
        """Return the members with their surrogate keys, plus the unknown member."""
        df = self.known(self.members(lake), lake)
        if self.key not in df.columns:
            df = with_surrogate_key(df, self.natural_key, self.key)
        unknown_row = [self.unknown_values().get(name) for name in df.columns]
        return df.union(literal_rows(lake.spark, [unknown_row], df.schema))

    def known(self, members: DataFrame, lake: Lake) -> DataFrame:
        """Add parent keys to the members, excluding any with the unknown member's natural key."""
        known_df = resolve_surrogate_keys(
            members.where(~self._is_spelled_unknown()), self.parents, lake
        )
        return known_df.select(
            *(parent.key for parent in self.parents), *members.columns
        )

    def matchable(self, lake: Lake) -> DataFrame:
        """Return the dimension rows that are eligible for a natural key lookup."""
        df = lake.dimension(self)
        if self.always_matches_unknown:
            return df
        source_unknown_df = self.members(lake).where(self._is_spelled_unknown())
        is_unknown = F.col(self.key) == UNKNOWN_KEY
        # Spark estimates a semi-join's size from its left side. Selecting from the source instead
        # would inflate the dimension's estimate to the source's size and force every fact to shuffle.
        unknown_df = lookup(
            df.where(is_unknown), source_unknown_df, self.natural_key, how="semi"
        )
        return df.where(~is_unknown).unionByName(unknown_df)

    def _is_spelled_unknown(self) -> Column:
        sentinels = self.unknown_values()
        return reduce(
            and_, (F.col(name).eqNullSafe(sentinels[name]) for name in self.natural_key)
        )

    def unknown_values(self) -> dict[str, object]:
        """Return the unknown member's non-null values by column name."""
        keys = dict.fromkeys(
            [self.key, *(parent.key for parent in self.parents)], UNKNOWN_KEY
        )
        return {**keys, **dict.fromkeys(self.natural_key, UNKNOWN_CODE), **self.unknown}


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table, partitioned by ``DATE_KEY``.

    Natural keys are stored alongside the surrogate keys so that unmatched rows can be traced and
    incremental loads can be merged.

    Attributes:
        name: The table name.
        rows: Returns the source rows, without surrogate keys or ``header`` and ``prices`` columns.
        identifiers: The data type of each natural key and date key column.
        dimensions: The referenced dimensions. Unmatched rows get a null foreign key.
        measures: The data type of each measure.
        control_measure: The measure whose total is reconciled across rebuilds and rewrites.
        unknown_where: Per dimension, a SQL predicate for the rows that map to its unknown member.
        has_one_date: Whether all rows share one date, so the write needs no shuffle by date.
        is_monthly: Whether the date grain is monthly. There are then few enough partitions for
            each task in a large build to write its own files, which also avoids that shuffle.
        header: Returns header records, whose first column is the join key. Their surrogate keys
            are resolved before the join, once per header instead of once per row.
        prices: Returns the ``price`` used for stock valuation. Its other columns are join keys.
        price_keys: The column names of those join keys in each silver stock and price table. They
            must be part of the table's grain and distribute its rows without skew.
        shared_inputs: The silver columns that the fact and its dimensions read more than once.
        series_keys: For a fact made up of short time series, the silver table's grain columns that
            identify a series. These are the natural keys of all the fact's dimensions.
    """

    name: str
    rows: Callable[[Lake], DataFrame]
    identifiers: Mapping[str, str]
    dimensions: tuple[Dimension, ...]
    measures: Mapping[str, str]
    control_measure: str
    unknown_where: Mapping[Dimension, str] = field(default_factory=dict)
    has_one_date: bool = False
    is_monthly: bool = False
    header: Callable[[Lake], DataFrame] | None = None
    prices: Callable[[Lake], DataFrame] | None = None
    price_keys: Mapping[CleansedTable, Sequence[str]] = field(default_factory=dict)
    shared_inputs: Mapping[SilverTable, Sequence[str]] = field(default_factory=dict)
    series_keys: Mapping[CleansedTable, Sequence[str]] = field(default_factory=dict)

    @property
    def schema(self) -> dict[str, str]:
        """The declared type of every column, in order."""
        keys = {dimension.key: "bigint" for dimension in self.dimensions}
        return {**self.identifiers, **keys, **self.measures}

    def narrowed(
        self, dimensions: Sequence[Dimension] | None, measures: Sequence[str] | None
    ) -> Fact:
        """Return a copy with only the given dimensions and measures; None selects all."""
        selected_measures = {
            name: self.measures[name] for name in measures or self.measures
        }
        selected_dims = tuple(
            dim for dim in self.dimensions if dimensions is None or dim in dimensions
        )
        return replace(self, dimensions=selected_dims, measures=selected_measures)

    def build(self, lake: Lake) -> DataFrame:
        """Build the fact's rows from the silver tables."""
        needs_valuation = self.prices is not None and STOCK_VALUE in self.measures
        df = self._priced_rows(lake) if needs_valuation else self.rows(lake)
        if self.header:
            header = self.header(lake)
            header_dims = [
                dim
                for dim in self.dimensions
                if set(dim.natural_key) <= set(header.columns)
            ]
            df = lookup(
                df,
                resolve_surrogate_keys(header, header_dims, lake),
                header.columns[:1],
            )
        df = self.with_keys(df, lake)
        if needs_valuation:
            df = df.withColumn(
                STOCK_VALUE, F.try_multiply("total_stock_qty", zero_if_null("price"))
            )
        return df.select(*self.schema)

    def build_whole(self, lake: Lake) -> DataFrame:
        """Return the same rows as ``build``, with a query plan optimized for a full scan.

        Large raw time series are shuffled at most once. Otherwise they would need one shuffle for
        deduplication and another for each dimension that is too large to broadcast.
        """
        raw_dfs = [
            lake.raw(table.source) for table in self.series_keys if lake.derives(table)
        ]
        if not is_large(*raw_dfs):
            return self.build(lake)
        large_dims = [
            dim for dim in self.dimensions if not fits_broadcast(lake.dimension(dim))
        ]
        if len(large_dims) <= 1 and all(
            table.keep_repeats for table in self.series_keys
        ):
            return self.build(lake)
        df = self.rows(lake.aligned(self.series_keys))
        keyed_df = (
            self._keyed_by_series(df, lake) if large_dims else self.with_keys(df, lake)
        )
        return keyed_df.select(*self.schema)

    def _keyed_by_series(self, df: DataFrame, lake: Lake) -> DataFrame:
        """Resolve surrogate keys once per series and join them to rows partitioned by series.

        Rows with a null natural key are resolved separately: they would match no series, but still
        need the surrogate keys of their other dimensions.
        """
        join_keys = [
            name for dimension in self.dimensions for name in dimension.natural_key
        ]
        non_null_key_df = df.where(~any_null(join_keys))
        null_key_df = df.where(any_null(join_keys))
        # Spark reuses a shuffle exchange only if both consumers read the same columns from it.
        pruning_barrier = with_pushdown_barrier(
            [F.col(name) for name in df.columns if name not in join_keys]
        )
        series_df = (
            non_null_key_df.select(*join_keys, pruning_barrier)
            .select(*join_keys)
            .distinct()
        )
        lookup_df = self.with_keys(series_df, lake).repartition(
            task_count(df), *join_keys
        )
        keyed_df = non_null_key_df.join(
            lookup_df.hint("shuffle_hash"), join_keys, "left"
        )
        return keyed_df.unionByName(self.with_keys(null_key_df, lake))

    def _priced_rows(self, lake: Lake) -> DataFrame:
        """Join stock to its ``price``. Large raw tables are co-partitioned during cleansing."""
        raw_dfs = [
            lake.raw(table.source) for table in self.price_keys if lake.derives(table)
        ]
        should_copartition = len(raw_dfs) == len(self.price_keys) and is_large(*raw_dfs)
        input_lake = lake.aligned(self.price_keys) if should_copartition else lake
        df = self.rows(input_lake)
        prices = self.prices(input_lake)
        join_keys = [name for name in prices.columns if name != "price"]
        if not should_copartition:
            return lookup(df, prices, join_keys)
        return self._keyed_apart(
            df.join(prices.hint("shuffle_hash"), join_keys, "left"), lake
        )

    def _keyed_apart(self, df: DataFrame, lake: Lake) -> DataFrame:
        """Resolve ``unknown_where`` keys; unknown-member rows skip the lookup and its shuffle."""
        for dimension, condition in self.unknown_where.items():
            if dimension in self.dimensions and dimension.key not in condition:
                is_unknown = F.expr(condition).eqNullSafe(True)
                unknown_df = df.where(is_unknown).withColumn(
                    dimension.key, F.lit(UNKNOWN_KEY)
                )
                df = resolve_surrogate_keys(
                    df.where(~is_unknown), [dimension], lake
                ).union(unknown_df)
        return df

    def with_keys(self, df: DataFrame, lake: Lake) -> DataFrame:
        """Add any of the fact's surrogate key columns that are missing from the DataFrame."""
        missing_dims = [dim for dim in self.dimensions if dim.key not in df.columns]
        unknown_overrides = {
            dimension.key: F.when(F.expr(condition), UNKNOWN_KEY).otherwise(
                F.col(dimension.key)
            )
            for dimension, condition in self.unknown_where.items()
            if dimension in missing_dims
        }
        return resolve_surrogate_keys(df, missing_dims, lake).withColumns(
            unknown_overrides
        )

    def code(self, dimension: Dimension, name: str) -> Column:
        """Return a natural key column, using the unknown member's value for rows that map to it."""
        is_unknown = F.expr(self.unknown_where.get(dimension, "false"))
        return F.when(is_unknown, dimension.unknown_values()[name]).otherwise(
            F.col(name)
        )


def get_referenced_dimensions(facts: Iterable[Fact]) -> list[Dimension]:
    """Return the distinct dimensions referenced by the given facts."""
    return list(
        dict.fromkeys(dimension for fact in facts for dimension in fact.dimensions)
    )


def resolve_surrogate_keys(
    df: DataFrame, dimensions: Sequence[Dimension], lake: Lake
) -> DataFrame:
    """Look up each dimension's surrogate key by natural key, preserving the row count.

    The largest dimensions are joined first so that their shuffles don't include the smaller
    dimensions' surrogate keys, which are hashes and compress poorly.
    """
    columns = [*df.columns, *(dimension.key for dimension in dimensions)]
    for dimension in sorted(
        dimensions, key=lambda dim: -input_bytes(lake.dimension(dim))
    ):
        lookup_df = dimension.matchable(lake).select(
            dimension.key, *dimension.natural_key
        )
        df = lookup(df, lookup_df, dimension.natural_key)
    return df.select(*columns)
