"""End-to-end pipeline for a planning area delivered only as exports with technical headers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.dates import key_in_calendar, key_to_month_start
from stockstrata.functions.measures import accuracy, ratio
from stockstrata.gold import facts
from stockstrata.gold.dimensions import CUSTOMER, PRODUCT
from stockstrata.gold.model import DATE_KEY, Dimension, Fact
from stockstrata.kpi.demand import DEMAND_MEASURES, PERIOD, member_code
from stockstrata.lake import Lake
from stockstrata.operators.combine import drill_across, literal_rows, union_by_name
from stockstrata.session import run_concurrently
from stockstrata.settings import LOADED_AT
from stockstrata.silver import tables as silver
from stockstrata.silver.model import CleansedTable

logger = logging.getLogger(__name__)

# Separates the planning area's tables from those of the main model.
TABLE_PREFIX = "mapped_"


def refresh_mapped_demand(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    history: str = "planning_history",
    outlook: str = "planning_outlook",
) -> DataFrame:
    """Build the demand tables from two mapped exports and return a monthly customer scorecard.

    Columns are resolved through the mapping sheets, and unmapped columns are null. The audit table
    ``unsupplied_columns`` lists any material, market or period column that no file supplies.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    warehouse = lake.warehouse
    exports = {silver.DEMAND_ACTUAL: history, silver.DEMAND_FORECAST: outlook}
    mappings = {
        table: lake.mapped_columns(table.source, name)
        for table, name in exports.items()
    }
    missing_columns = []

    def write_silver(table: CleansedTable) -> DataFrame:
        name, mapping = exports[table], mappings[table]
        delivered_columns = lake.delivered_columns(name)
        for column in table.source.grain:
            if mapping.get(column) not in delivered_columns:
                logger.warning("no file of %s supplies its %s", name, column)
                missing_columns.append((name, column))
        null_cols = dict.fromkeys(
            table.source.columns.keys() - mapping, F.lit(None).cast("string")
        )
        renamed_cols = (
            F.col(header).alias(column) for column, header in mapping.items()
        )
        raw_df = (
            lake.records(name, [*mapping.values()])
            .select(*renamed_cols, LOADED_AT)
            .withColumns(null_cols)
        )
        return warehouse.silver.save(TABLE_PREFIX + table.name, table.build(raw_df))

    def write_gold(table: Dimension | Fact) -> DataFrame:
        partition_by = DATE_KEY if isinstance(table, Fact) else None
        return warehouse.gold.save(
            TABLE_PREFIX + table.name, table.build(lake), partition_by
        )

    for write_table, tables in (
        (write_silver, list(exports)),
        (write_gold, [PRODUCT, CUSTOMER]),
    ):
        lake = lake.with_tables(
            dict(zip(tables, run_concurrently(spark, write_table, tables)))
        )
    facts_df = union_by_name(
        run_concurrently(
            spark, write_gold, [facts.DEMAND_ACTUAL, facts.DEMAND_FORECAST]
        )
    )
    audit_df = literal_rows(
        spark, sorted(missing_columns), "source_table string, business_name string"
    )
    warehouse.audit["unsupplied_columns"].overwrite(audit_df)
    return _build_scorecard(facts_df)


def _build_scorecard(facts_df: DataFrame) -> DataFrame:
    measures_df = facts_df.where(key_in_calendar(DATE_KEY)).select(
        key_to_month_start(DATE_KEY).alias(PERIOD),
        member_code(CUSTOMER),
        *DEMAND_MEASURES,
        F.isnull(PRODUCT.key).cast("int").alias("unmatched_rows"),
    )
    return drill_across([PERIOD, "customer_id"], measures_df).withColumns(
        {
            "fca_consensus": accuracy("actual_quantity", "forecast_consensus"),
            "fca_ibp": accuracy("actual_quantity", "forecast_ibp"),
            "budget_attainment": ratio("actual_quantity", "forecast_budget"),
        }
    )
