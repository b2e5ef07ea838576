"""Combined sales and forecast data used as the base for all forecast accuracy reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstrata.functions.dates import key_in_calendar, key_to_month_start
from stockstrata.gold.dimensions import PRODUCT
from stockstrata.gold.facts import DEMAND_ACTUAL, DEMAND_FORECAST
from stockstrata.gold.model import DATE_KEY, Dimension, Fact, resolve_surrogate_keys
from stockstrata.lake import Lake
from stockstrata.operators.combine import drill_across, union_by_name
from stockstrata.operators.lookup import lookup

PERIOD = "period_date"
DEMAND_MEASURES = ("actual_quantity", *DEMAND_FORECAST.measures)


def member_code(dimension: Dimension) -> Column:
    """Return a fact row's dimension member code, or null if it has no match in the dimension."""
    code_col = dimension.natural_key[-1]
    return F.when(F.isnotnull(dimension.key), F.col(code_col)).alias(code_col)


def _member_codes(dimensions: Sequence[Dimension]) -> dict[str, Column]:
    return {
        dimension.natural_key[-1]: member_code(dimension) for dimension in dimensions
    }


def get_monthly_fact_rows(
    lake: Lake,
    fact: Fact,
    *dimensions: Dimension,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Return fact rows within the calendar range, with ``PERIOD`` and dimension member codes."""
    fact_df = lake.fact(fact, dimensions, measures).where(key_in_calendar(DATE_KEY))
    return fact_df.withColumns(
        {PERIOD: key_to_month_start(DATE_KEY), **_member_codes(dimensions)}
    )


def union_demand_facts(lake: Lake, *dimensions: Dimension) -> DataFrame:
    """Union the sales and forecast fact tables."""
    facts = (DEMAND_ACTUAL, DEMAND_FORECAST)
    if all(lake.warehouse.gold[fact.name].exists() for fact in facts):
        demand_df = union_by_name(
            get_monthly_fact_rows(lake, fact, *dimensions) for fact in facts
        )
    else:
        # Resolve surrogate keys after the union so each lookup runs once for both facts.
        demand_df = resolve_surrogate_keys(
            union_by_name(get_monthly_fact_rows(lake, fact) for fact in facts),
            dimensions,
            lake,
        )
        demand_df = demand_df.withColumns(_member_codes(dimensions))
    return demand_df.select(PERIOD, "matnr", "customer_id", *DEMAND_MEASURES)


def aggregate_monthly_demand(lake: Lake, *dimensions: Dimension) -> DataFrame:
    """Sum sales and forecasts by month and ``dimensions``, grouping unmatched codes under null."""
    grain = [*(dimension.natural_key[-1] for dimension in dimensions), PERIOD]
    return drill_across(
        grain, union_demand_facts(lake, *dimensions).select(*grain, *DEMAND_MEASURES)
    )


def with_material_group(df: DataFrame, lake: Lake) -> DataFrame:
    """Add the material group (``matkl``) by looking up ``matnr``; null for unknown products."""
    return lookup(df, lake.dimension(PRODUCT).select("matnr", "matkl"), ["matnr"])
