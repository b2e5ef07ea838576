"""Referential integrity checks from the facts to the dimensions and the calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.measures import zero_if_null
from stockstrata.gold.dimensions import DATE, DIMENSIONS
from stockstrata.gold.facts import FACTS
from stockstrata.gold.model import DATE_KEY, Dimension, Fact, get_referenced_dimensions
from stockstrata.gold.store import open_gold_lake
from stockstrata.lake import Lake
from stockstrata.operators.combine import literal_rows, union_by_name
from stockstrata.operators.lookup import lookup

_DATE_KEYS = (DATE_KEY, "snapshot_key")


def _count_key_usage(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, as ``rows``, per ``table_name``, ``key_column`` and ``key``."""
    keys_df = union_by_name(
        df.unpivot([], df.columns, "key_column", "key").withColumn(
            "table_name", F.lit(name)
        )
        for name, df in tables.items()
    )
    return keys_df.groupBy("table_name", "key_column", "key").agg(
        F.count("*").alias("rows")
    )


def _sum_rows_where(condition: Column) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col("rows"))))


def orphan_dates(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows whose date is null or outside the calendar, per fact and date key column."""
    lake = Lake(spark, landing_dir, warehouse_dir)
    date_keys = {
        fact: [key for key in _DATE_KEYS if key in fact.schema] for fact in FACTS
    }
    usage_df = _count_key_usage(
        {
            fact.name: lake.fact(fact, ()).select(*keys)
            for fact, keys in date_keys.items()
        }
    )
    calendar_df = lake.dimension(DATE).select(
        F.col(DATE_KEY).alias("key"), F.lit(True).alias("known")
    )
    group_keys = ["table_name", "key_column"]
    stats_df = (
        lookup(usage_df, calendar_df, ["key"])
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            _sum_rows_where(F.isnull("key")).alias("null_rows"),
            _sum_rows_where(F.isnotnull("key") & F.isnull("known")).alias(
                "outside_rows"
            ),
            _sum_rows_where(F.isnull("known")).alias("orphan_rows"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )
    expected_rows = [
        (fact.name, key) for fact, keys in date_keys.items() for key in keys
    ]
    return (
        literal_rows(spark, expected_rows, "table_name string, key_column string")
        .join(stats_df, group_keys, "left")
        .fillna(0, ["row_count", "null_rows", "outside_rows", "orphan_rows"])
    )


def unmatched_keys(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the natural keys of fact rows with a null surrogate key, for master data correction."""
    lake = open_gold_lake(
        spark, landing_dir, warehouse_dir, get_referenced_dimensions(FACTS)
    )
    unmatched_df = union_by_name(
        _find_unmatched_codes(lake.fact(fact), fact) for fact in FACTS
    )
    return unmatched_df.groupBy(*unmatched_df.columns).agg(
        F.count("*").alias("row_count")
    )


def _find_unmatched_codes(df: DataFrame, fact: Fact) -> DataFrame:
    def get_unmatched_key(dimension: Dimension) -> Column:
        first, *others = map(F.col, dimension.natural_key)
        second = others[0] if others else F.lit(None).cast("string")
        codes = F.struct(
            F.lit(dimension.key).alias("key_column"),
            first.alias("code_1"),
            second.alias("code_2"),
        )
        return F.when(F.isnull(dimension.key), codes)

    return (
        df.select(
            F.explode(F.array(*map(get_unmatched_key, fact.dimensions))).alias("miss")
        )
        .where(F.isnotnull("miss"))
        .select(F.lit(fact.name).alias("table_name"), "miss.*")
    )


def relationships(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile the cardinality and dimension coverage of each stored dimension-to-fact relationship.

    A relationship is one-to-many, as a BI model requires, if ``duplicate_keys`` and
    ``dangling_rows`` are 0. Both sides are aggregated by key before the join to avoid skew.
    """
    lake = open_gold_lake(spark, landing_dir, warehouse_dir, FACTS)
    fact_dim_pairs = [
        (fact, dimension) for fact in FACTS for dimension in fact.dimensions
    ]
    dimensions = get_referenced_dimensions(FACTS)
    members_df = _count_key_usage(
        {dim.name: lake.dimension(dim).select(dim.key) for dim in dimensions}
    )
    dim_stats_df = members_df.groupBy("key_column").agg(
        F.sum("rows").alias("member_count"),
        F.count_if(F.col("rows") > 1).alias("duplicate_keys"),
    )

    usage_df = _count_key_usage(
        {
            fact.name: lake.fact(fact).select(*(dim.key for dim in fact.dimensions))
            for fact in FACTS
        }
    )
    dim_keys_df = members_df.select("key_column", "key", F.lit(True).alias("known"))
    fact_stats_df = (
        lookup(usage_df, dim_keys_df, ["key_column", "key"])
        .groupBy(F.col("table_name").alias("fact_name"), "key_column")
        .agg(
            _sum_rows_where(F.isnotnull("key")).alias("linked_rows"),
            _sum_rows_where(F.isnull("key")).alias("null_rows"),
            F.count("key").alias("used_members"),
            _sum_rows_where(F.isnotnull("key") & F.isnull("known")).alias(
                "dangling_rows"
            ),
        )
    )
    expected_rows = [(fact.name, dim.name, dim.key) for fact, dim in fact_dim_pairs]
    return (
        literal_rows(
            spark,
            expected_rows,
            "fact_name string, dimension_name string, key_column string",
        )
        .join(dim_stats_df, "key_column", "left")
        .join(fact_stats_df, ["fact_name", "key_column"], "left")
        .drop("key_column")
        .fillna(0)
    )


def dimension_uniqueness(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count each dimension's members and distinct surrogate and natural keys, which must match."""
    lake = Lake(spark, landing_dir, warehouse_dir)
    members_df = union_by_name(
        lake.dimension(dimension).select(
            F.lit(dimension.name).alias("table_name"),
            F.col(dimension.key).cast("bigint").alias("key"),
            F.array(*dimension.natural_key).cast("array<string>").alias("natural_key"),
        )
        for dimension in DIMENSIONS
    )
    return members_df.groupBy("table_name").agg(
        F.count("*").alias("member_count"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_distinct("natural_key").alias("distinct_natural_keys"),
        F.count_if(F.col("key") <= 0).alias("unknown_members"),
    )
