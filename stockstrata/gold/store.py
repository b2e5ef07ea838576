"""Functions for writing gold tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.measures import zero_if_null, total
from stockstrata.gold.model import DATE_KEY, Dimension, Fact, get_referenced_dimensions
from stockstrata.lake import Lake
from stockstrata.operators.sizing import is_large
from stockstrata.session import run_concurrently
from stockstrata.silver.model import SilverTable
from stockstrata.storage.staging import staged


def rebuild_dimension(lake: Lake, dimension: Dimension) -> DataFrame:
    """Rebuild a dimension and return its stored rows."""
    write_dimensions(lake, [dimension])
    return lake.dimension(dimension)


def rebuild_fact(lake: Lake, fact: Fact) -> DataFrame:
    """Rebuild a fact and return its stored rows."""
    write_facts(lake, [fact])
    return lake.fact(fact)


def write_dimensions(lake: Lake, dimensions: Sequence[Dimension]) -> None:
    """Overwrite the dimensions' data and schema, writing those that have parents last."""

    def overwrite(dimension: Dimension) -> None:
        lake.warehouse.gold[dimension.name].overwrite(dimension.build(lake))

    with lake.building():
        run_concurrently(
            lake.spark, overwrite, [dim for dim in dimensions if not dim.parents]
        )
        run_concurrently(
            lake.spark, overwrite, [dim for dim in dimensions if dim.parents]
        )


def write_facts(lake: Lake, facts: Sequence[Fact]) -> None:
    """Overwrite the facts' data and schema, partitioning by date."""

    def overwrite(fact: Fact) -> None:
        table = lake.warehouse.gold[fact.name]
        with _stage_shared_inputs(lake, [fact]) as staged_lake:
            df = fact.build_whole(staged_lake)
            if fact.has_one_date or (fact.is_monthly and is_large(df)):
                table.publish(table.stage(df, DATE_KEY))
            else:
                table.overwrite(df, DATE_KEY)

    with lake.building():
        run_concurrently(lake.spark, overwrite, facts)


@contextmanager
def _stage_shared_inputs(lake: Lake, facts: Sequence[Fact]) -> Iterator[Lake]:
    """Stage the facts' shared inputs that would otherwise be recomputed on every read."""
    shared_columns: dict[SilverTable, list[str]] = {}
    for fact in facts:
        for table, columns in fact.shared_inputs.items():
            shared_columns[table] = list(
                dict.fromkeys([*shared_columns.get(table, ()), *columns])
            )
    to_stage = list(filter(lake.derives, shared_columns))
    with ExitStack() as stack:

        def stage(table: SilverTable) -> DataFrame:
            return stack.enter_context(
                staged(lake.silver(table, *shared_columns[table]))
            )

        yield lake.with_tables(
            dict(zip(to_stage, run_concurrently(lake.spark, stage, to_stage)))
        )


def write_missing_tables(lake: Lake, tables: Sequence[Dimension | Fact]) -> None:
    """Write the given tables that don't exist yet, plus any missing dimensions they need."""
    gold = lake.warehouse.gold
    missing_facts = [
        table
        for table in tables
        if isinstance(table, Fact) and not gold[table.name].exists()
    ]
    requested_dims = [table for table in tables if isinstance(table, Dimension)]
    required_dims = dict.fromkeys(
        [*requested_dims, *get_referenced_dimensions(missing_facts)]
    )
    with lake.building(), _stage_shared_inputs(lake, missing_facts) as staged_lake:
        write_dimensions(
            staged_lake, [dim for dim in required_dims if not gold[dim.name].exists()]
        )
        write_facts(staged_lake, missing_facts)


def open_gold_lake(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None,
    tables: Sequence[Dimension | Fact],
) -> Lake:
    """Open a lake for a job that works on stored gold tables.

    If ``warehouse_dir`` is given, it is used as is. Otherwise, the tables are first built in a new
    warehouse.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    if warehouse_dir is None:
        write_missing_tables(lake, tables)
    return lake


def compute_control_totals(lake: Lake, fact: Fact) -> DataFrame:
    """Return one row with a fact's row count, distinct date count and control measure total."""
    by_date = lake.fact(fact).groupBy(DATE_KEY)
    date_totals = by_date.agg(
        F.count("*").alias("rows"), F.sum(fact.control_measure).alias("quantity")
    )
    return date_totals.agg(
        F.lit(fact.name).alias("table_name"),
        zero_if_null(F.sum("rows")).alias("row_count"),
        F.count("*").alias("date_count"),
        total("quantity").alias("quantity_total"),
    )
