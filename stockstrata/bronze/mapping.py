"""Rename planning export columns to business names using the delivered mapping sheets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.lake import Lake
from stockstrata.operators.combine import literal_rows, union_by_name
from stockstrata.operators.profile import (
    TEXT_PROFILE_SCHEMA,
    summary_rows,
    text_profile,
)
from stockstrata.session import run_concurrently
from stockstrata.sources.deliveries import is_extract
from stockstrata.storage.catalog import quoted

_REPORT_SCHEMA = f"source_table string, business_name string, source_column string, {TEXT_PROFILE_SCHEMA}"


def apply_mapping(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Select, rename and save each mapped source's included columns, and return their profiles."""
    lake = Lake(spark, landing_dir, warehouse_dir)
    deliveries = lake.landing.deliveries()
    mappings = lake.mappings()

    def save_and_profile(source: str) -> DataFrame:
        mapping = mappings[source]
        fields = {
            f"field_{index}": column for index, column in enumerate(mapping.values())
        }
        names = _deduplicate_column_names(mapping)
        records = (
            deliveries.records(is_extract(source), fields).select(*fields).toDF(*names)
        )
        profiles = (
            {
                "source_table": source,
                "business_name": business_name,
                "source_column": column,
            }
            | text_profile(F.col(quoted(name)))
            for name, (business_name, column) in zip(names, mapping.items())
        )
        return summary_rows(lake.warehouse.mapped.save(source, records), profiles)

    profiles = run_concurrently(spark, save_and_profile, list(mappings))
    return union_by_name(profiles or [literal_rows(spark, [], _REPORT_SCHEMA)])


def _deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Append underscores to make names unique under Spark's case-insensitive resolution."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())
