"""Mapping sheets that translate technical column names in planning exports to business names."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockstrata.functions.cleaning import whole_number
from stockstrata.functions.csv_text import clean_column_name
from stockstrata.settings import LOADED_AT
from stockstrata.sources.deliveries import MAPPING_FOLDER, Deliveries

RULE_NAMES = ("source_table", "source_column", "business_name")
SHEET_COLUMNS = (*RULE_NAMES, "include_in_gold")


def get_active_rules(deliveries: Deliveries) -> DataFrame:
    """Return the source column for each business name flagged with ``include_in_gold``.

    The latest sheet takes precedence for each source column. Ties are broken by business name
    ascending, then include flag descending. If several columns of a source table map to the same
    business name, the column that sorts first is used.
    """
    is_mapping_sheet = F.col("source_root") == MAPPING_FOLDER
    records_df = deliveries.records(
        is_mapping_sheet, {name: name for name in SHEET_COLUMNS}
    )
    include_flag = whole_number(F.col("include_in_gold"))
    precedence = F.struct(
        -F.unix_micros(LOADED_AT),
        "business_name",
        include_flag.isNull(),
        -include_flag.cast("bigint"),
        include_flag.alias("flag"),
    )
    return (
        records_df.dropna(subset=RULE_NAMES)
        .groupBy(
            "source_table",
            clean_column_name(F.col("source_column")).alias("source_column"),
        )
        .agg(F.min(precedence).alias("rule"))
        .where(F.col("rule.flag") == 1)
        .groupBy("source_table", "rule.business_name")
        .agg(F.min("source_column").alias("source_column"))
    )


def collect_rules_by_source(rules_df: DataFrame) -> dict[str, dict[str, str]]:
    """Collect the active rules (one per column) as ``{source: {business_name: column}}``."""
    mappings: dict[str, dict[str, str]] = defaultdict(dict)
    for source, business_name, column in sorted(rules_df.collect()):
        mappings[source][business_name] = column
    return dict(mappings)
