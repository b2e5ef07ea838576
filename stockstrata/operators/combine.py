"""Operators for combining tables without fact-to-fact joins."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StructType

from stockstrata.functions.measures import zero_if_null, total


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    union_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df


def drill_across(grain: Sequence[str], *facts: DataFrame) -> DataFrame:
    """Sum the measures of several fact tables at a shared grain, returning one row per key.

    Every non-grain column is a measure and defaults to 0 where its fact table has no rows. A union
    needs one partially aggregated shuffle for any number of tables, preserves null keys and
    unmatched rows, and avoids join fan-out.
    """
    union_df = union_by_name(facts)
    measures = [
        (
            total(field.name, field.dataType.scale)
            if isinstance(field.dataType, DecimalType)
            else zero_if_null(F.sum(field.name))
        ).alias(field.name)
        for field in union_df.schema
        if field.name not in grain
    ]
    return union_df.groupBy(*grain).agg(*measures)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty tables."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Build a small metadata DataFrame from rows embedded in the query plan as a literal.

    Unlike ``createDataFrame`` on a list, this needs no Python workers and has a known size.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows], default=str)
    parsed = F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))
