"""Deduplicate raw rows to the current version of each grain key.

The current row is the most recently loaded one. Ties are broken by comparing stored columns from
left to right, ascending with nulls first, so the result never depends on row order.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstrata.functions.cleaning import (
    PADDING_RULES,
    PERIOD_RULES,
    with_pushdown_barrier,
)
from stockstrata.operators.sizing import repartition_by_size
from stockstrata.settings import LOADED_AT
from stockstrata.sources.definitions import Source

VERSION = "version"


def version(source: Source, columns: Collection[str]) -> Column:
    """Pack a raw row into a struct that sorts first for the current row.

    Columns after the last requested one could only break ties between rows whose requested values
    are identical. They are pruned to avoid reading and shuffling long text columns.
    """
    stored_columns = list(source.columns)
    sort_columns = stored_columns[: max(map(stored_columns.index, columns)) + 1]
    return F.struct((-F.unix_micros(LOADED_AT)).alias("age"), *sort_columns)


def partition_by_series(raw_df: DataFrame, source: Source) -> DataFrame:
    """Repartition by the source's series keys, if it has any, while the rows are still narrow."""
    return (
        repartition_by_size(raw_df, *map(source.clean, source.series))
        if source.series
        else raw_df
    )


def build_versioned_rows(
    raw_df: DataFrame, source: Source, columns: Collection[str]
) -> DataFrame:
    """Return the cleaned grain columns and the ``VERSION`` struct of every raw row."""
    grain_columns = _build_projection(
        source, {name: source.clean(name) for name in source.grain}
    )
    return raw_df.select(*grain_columns, version(source, columns).alias(VERSION))


def get_latest_versions(df: DataFrame, source: Source, *extra_keys: str) -> DataFrame:
    """Keep the minimum ``VERSION`` per grain key and ``extra_keys``, treating nulls as equal.

    Partial aggregation reduces heavily duplicated keys within each task before the shuffle, and
    Spark sorts by the grouping columns to do so. Zero-padded keys share a prefix, so their hash
    goes first, which lets the sort prefix resolve most comparisons. Document numbers need no hash,
    and omitting it lets a downstream join on the same grain avoid a shuffle.
    """
    keys = [*source.grain, *extra_keys]
    is_padded = source.columns[keys[0]] in PADDING_RULES
    grouped = df.groupBy(F.xxhash64(*keys), *keys) if is_padded else df.groupBy(*keys)
    return grouped.agg(F.min(VERSION).alias(VERSION)).select(*keys, VERSION)


def unpack_version_columns(
    source: Source, columns: Sequence[str], raw_columns: Collection[str] = ()
) -> list[Column]:
    """Select columns of versioned rows, cleaned unless in ``raw_columns``, with periods last."""

    def extract_field(name: str) -> Column:
        raw_value = F.col(f"{VERSION}.{name}")
        return raw_value if name in raw_columns else source.columns[name](raw_value)

    grain_columns = [F.col(name) for name in columns if name in source.grain]
    value_exprs = {
        name: extract_field(name) for name in columns if name not in source.grain
    }
    return [*grain_columns, *_build_projection(source, value_exprs)]


def loaded_at() -> Column:
    """Return the load timestamp of versioned rows."""
    return F.timestamp_micros(-F.col(f"{VERSION}.age"))


def get_current_rows(
    raw_df: DataFrame,
    source: Source,
    columns: Sequence[str],
    raw_columns: Collection[str] = (),
    *,
    in_place: bool = False,
) -> DataFrame:
    """Return the given columns of the current row for each cleaned grain key.

    Use ``in_place`` when the input is already partitioned by a subset of the grain. It preserves
    that partitioning, which Spark would lose track of if the period columns passed through
    ``with_pushdown_barrier``.
    """
    if in_place:
        df = raw_df.select(
            *source.cleaned(*source.grain), version(source, columns).alias(VERSION)
        )
    else:
        df = build_versioned_rows(partition_by_series(raw_df, source), source, columns)
    return get_latest_versions(df, source).select(
        *unpack_version_columns(source, columns, raw_columns)
    )


def get_all_rows(
    raw_df: DataFrame, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Return the given columns of every row, cleaned, including duplicates and superseded rows."""
    return raw_df.select(
        *_build_projection(source, {name: source.clean(name) for name in columns})
    )


def _build_projection(source: Source, exprs: Mapping[str, Column]) -> list[Column]:
    other_cols, period_cols = [], []
    for name, expr in exprs.items():
        (period_cols if source.columns[name] in PERIOD_RULES else other_cols).append(
            expr.alias(name)
        )
    return (
        [*other_cols, with_pushdown_barrier(period_cols)] if period_cols else other_cols
    )
