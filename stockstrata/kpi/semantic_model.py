"""Named measures over the galaxy schema that can be evaluated at any grain and with any filters."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstrata.functions import dates
from stockstrata.functions.measures import accuracy, zero_if_null, ratio
from stockstrata.gold import dimensions, facts
from stockstrata.gold.model import DATE_KEY, Dimension, Fact
from stockstrata.kpi.demand import PERIOD
from stockstrata.kpi.lags import snapshot_lag
from stockstrata.lake import Lake
from stockstrata.operators import time_series
from stockstrata.operators.combine import union_by_name
from stockstrata.operators.lookup import lookup

Filters = Mapping[str, Collection[object]]

# Aggregation window for each row: year to date, or a number of trailing months.
Span = Literal["ytd"] | int


@dataclass(frozen=True)
class SumMeasure:
    """A base measure that sums one fact table column.

    Attributes:
        fact: The source fact table.
        column: The column to sum.
        where: Returns a predicate selecting the fact rows to include.
        needs: An attribute across which the measure is not additive.
        null_if_absent: Whether a group with no matching rows yields null instead of 0.
    """

    fact: Fact
    column: str
    where: Callable[[], Column] | None = None
    needs: str | None = None
    null_if_absent: bool = False

    def row_value(self) -> Column:
        """Return the row-level value to sum, or null if the row does not match ``where``."""
        return (
            F.when(self.where(), F.col(self.column))
            if self.where
            else F.col(self.column)
        )


@dataclass(frozen=True)
class DerivedMeasure:
    """A measure computed from the aggregated base measures in each result row."""

    function: Callable[..., Column]
    inputs: tuple[str, ...]


def _make_lag_measure(lag_months: int) -> SumMeasure:
    return SumMeasure(
        facts.FORECAST_SNAPSHOT,
        "forecast_consensus",
        where=lambda: snapshot_lag() == lag_months,
        null_if_absent=True,
    )


SUM_MEASURES = {
    "total_sales_history": SumMeasure(facts.DEMAND_ACTUAL, "actual_quantity"),
    "net_sales": SumMeasure(facts.DEMAND_ACTUAL, "net_actual_quantity"),
    "revenue": SumMeasure(facts.DEMAND_ACTUAL, "actual_revenue"),
    "forecast_consensus": SumMeasure(facts.DEMAND_FORECAST, "forecast_consensus"),
    "forecast_ibp": SumMeasure(facts.DEMAND_FORECAST, "forecast_ibp"),
    "forecast_budget": SumMeasure(facts.DEMAND_FORECAST, "forecast_budget"),
    "forecast_ibp_consensus": SumMeasure(
        facts.SYSTEM_CONSENSUS, "forecast_ibp_consensus"
    ),
    "forecast_lag3": _make_lag_measure(3),
    "forecast_lag6": _make_lag_measure(6),
    "order_quantity": SumMeasure(facts.PURCHASE_ORDER, "order_quantity"),
    "delivered_quantity": SumMeasure(facts.PURCHASE_ORDER, "delivered_quantity"),
    "open_quantity": SumMeasure(facts.PURCHASE_ORDER, "open_quantity"),
    "order_value": SumMeasure(
        facts.PURCHASE_ORDER, "net_order_value", needs="currency_code"
    ),
    "stock_qty": SumMeasure(facts.INVENTORY, "total_stock_qty"),
    "available_stock_qty": SumMeasure(facts.INVENTORY, "available_stock_qty"),
    "stock_value": SumMeasure(facts.INVENTORY, "total_stock_value"),
    "month_end_stock_qty": SumMeasure(
        facts.MONTH_END_STOCK, "total_stock_qty", needs=PERIOD
    ),
    "month_end_stock_value": SumMeasure(
        facts.MONTH_END_STOCK, "total_stock_value", needs=PERIOD
    ),
    "inspection_lot_qty": SumMeasure(facts.RELEASE_EXTERN, "inspection_lot_qty"),
    "defective_qty": SumMeasure(facts.RELEASE_EXTERN, "defective_qty"),
    "internal_defective_qty": SumMeasure(facts.RELEASE_INTERNAL, "defective_qty"),
}
DERIVED_MEASURES = {
    "fca_consensus": DerivedMeasure(
        accuracy, ("total_sales_history", "forecast_consensus")
    ),
    "fca_ibp": DerivedMeasure(accuracy, ("total_sales_history", "forecast_ibp")),
    "fca_ibp_consensus": DerivedMeasure(
        accuracy, ("total_sales_history", "forecast_ibp_consensus")
    ),
    "fca_lag3": DerivedMeasure(accuracy, ("total_sales_history", "forecast_lag3")),
    "fca_lag6": DerivedMeasure(accuracy, ("total_sales_history", "forecast_lag6")),
    "budget_attainment": DerivedMeasure(
        ratio, ("total_sales_history", "forecast_budget")
    ),
    "delivered_share": DerivedMeasure(ratio, ("delivered_quantity", "order_quantity")),
    "defect_rate": DerivedMeasure(ratio, ("defective_qty", "inspection_lot_qty")),
}

_DIMENSION_ATTRIBUTES = {
    dimensions.DATE: (
        "year",
        "quarter",
        "month_number",
        "month_name",
        PERIOD,
        "calendar_date",
    ),
    dimensions.PRODUCT: ("matnr", "mtart", "matkl"),
    dimensions.CUSTOMER: ("customer_id",),
    dimensions.SUPPLIER: ("supplier_id",),
    dimensions.LOCATION: ("plant_code",),
    dimensions.STORAGE: ("storage_location_code",),
    dimensions.BATCH: ("batch_code",),
    dimensions.CURRENCY: ("currency_code",),
    dimensions.UOM: ("uom_code",),
}
ATTRIBUTES = {
    name: dimension
    for dimension, names in _DIMENSION_ATTRIBUTES.items()
    for name in names
}


def evaluate_measures(
    lake: Lake,
    measures: Sequence[str],
    grain: Sequence[str] = (),
    filters: Filters | None = None,
    span: Span | None = None,
) -> DataFrame:
    """Evaluate measures for each combination of grain values present in any of their fact tables.

    Facts are unioned and aggregated by natural key, never joined to each other, and dimension
    lookups run only on those aggregates. Fact rows with no matching dimension member, or no date
    in the calendar range, get null attributes.

    Args:
        lake: The lake to read fact tables from.
        measures: Names from ``SUM_MEASURES`` and ``DERIVED_MEASURES``.
        grain: Names from ``ATTRIBUTES`` to group by; empty for a grand total.
        filters: Allowed values by attribute name.
        span: Year-to-date or trailing-month window for a monthly grain. When set, date filters
            select the output rows without excluding any months from their windows.

    Raises:
        ValueError: If a name is unknown, or a measure is not valid at the requested grain.
    """
    filters = filters or {}
    attributes = list(dict.fromkeys([*grain, *filters]))
    base_measures = _resolve_base_measures(measures)
    fixed_attributes = {
        *grain,
        *(name for name, values in filters.items() if len(values) == 1),
    }
    _validate_request(base_measures, attributes, fixed_attributes)
    if span is not None:
        _validate_span(base_measures, grain, attributes, span)

    date_filters = {
        name: values for name, values in filters.items() if _is_date_attribute(name)
    }
    partial_sums_df = _compute_partial_sums(
        lake, base_measures, attributes, _build_partition_filter(date_filters, span)
    )
    for name in filters.keys() - date_filters.keys():
        partial_sums_df = partial_sums_df.where(F.col(name).isin(list(filters[name])))
    sum_exprs = [
        (F.sum(name) if measure.null_if_absent else zero_if_null(F.sum(name))).alias(
            name
        )
        for name, measure in base_measures.items()
    ]
    output_cols = [
        (
            DERIVED_MEASURES[name].function(*DERIVED_MEASURES[name].inputs).alias(name)
            if name in DERIVED_MEASURES
            else name
        )
        for name in measures
    ]
    totals_df = partial_sums_df.groupBy(*grain).agg(*sum_exprs)
    if span is not None:
        totals_df = _accumulate_over_span(totals_df, grain, base_measures, span).where(
            _matches_date_filters(F.col(PERIOD), date_filters)
        )
    return totals_df.select(*grain, *output_cols)


def _accumulate_over_span(
    monthly_df: DataFrame,
    grain: Sequence[str],
    base_measures: Mapping[str, SumMeasure],
    span: Span,
) -> DataFrame:
    """Replace each monthly sum with its year-to-date or trailing-window total."""
    series_key = [name for name in grain if not _is_date_attribute(name)]
    window = (
        time_series.year_to_date_window(series_key, PERIOD)
        if span == "ytd"
        else time_series.trailing_window(series_key, "month", span)
    )
    indexed_df = monthly_df.withColumn("month", dates.month_index(PERIOD))
    return indexed_df.withColumns(
        {name: F.sum(name).over(window) for name in base_measures}
    )


def _resolve_base_measures(measures: Sequence[str]) -> dict[str, SumMeasure]:
    valid_names = [*SUM_MEASURES, *DERIVED_MEASURES]
    if not measures or not set(measures) <= set(valid_names):
        raise ValueError(f"measures must be among {valid_names}, not {list(measures)}")
    inputs = (
        DERIVED_MEASURES[name].inputs if name in DERIVED_MEASURES else [name]
        for name in measures
    )
    return {name: SUM_MEASURES[name] for names in inputs for name in names}


def _validate_request(
    base_measures: Mapping[str, SumMeasure],
    attributes: Sequence[str],
    fixed_attributes: set[str],
) -> None:
    if not set(attributes) <= ATTRIBUTES.keys():
        raise ValueError(
            f"attributes must be among {list(ATTRIBUTES)}, not {attributes}"
        )
    for name, measure in base_measures.items():
        if measure.needs and measure.needs not in fixed_attributes:
            raise ValueError(f"{name} can't be added across values of {measure.needs}")
        for attribute in attributes:
            if ATTRIBUTES[attribute] not in (dimensions.DATE, *measure.fact.dimensions):
                raise ValueError(f"{name} has no relationship to {attribute}")


def _validate_span(
    base_measures: Mapping[str, SumMeasure],
    grain: Sequence[str],
    attributes: Sequence[str],
    span: Span,
) -> None:
    if span != "ytd" and not (isinstance(span, int) and span > 0):
        raise ValueError(f'a span is "ytd" or a number of months, not {span!r}')
    if PERIOD not in grain or "calendar_date" in attributes:
        raise ValueError(
            f"a span needs {PERIOD} in the grain, and as the finest date in use"
        )
    for name, measure in base_measures.items():
        if measure.needs == PERIOD:
            raise ValueError(f"{name} can't be added across values of {PERIOD}")


def _compute_partial_sums(
    lake: Lake,
    base_measures: Mapping[str, SumMeasure],
    attributes: Sequence[str],
    partition_filter: Column,
) -> DataFrame:
    """Return partial sums of the base measures with the requested dimension attributes."""
    date_exprs = {
        name: _date_attributes(_fact_date())[name]
        for name in attributes
        if _is_date_attribute(name)
    }
    lookup_dimensions = dict.fromkeys(
        ATTRIBUTES[name] for name in attributes if not _is_date_attribute(name)
    )
    natural_keys = {
        alias: (dimension, name)
        for dimension in lookup_dimensions
        for alias, name in _natural_key_aliases(dimension).items()
    }

    def project_fact(fact: Fact) -> DataFrame:
        fact_measures = {
            name: measure
            for name, measure in base_measures.items()
            if measure.fact is fact
        }
        columns = date_exprs | {
            alias: fact.code(*key) for alias, key in natural_keys.items()
        }
        columns |= {
            name: measure.row_value() for name, measure in fact_measures.items()
        }
        fact_df = lake.fact(
            fact, (), [measure.column for measure in fact_measures.values()]
        ).where(partition_filter)
        return fact_df.select(*(column.alias(name) for name, column in columns.items()))

    partial_sums_df = union_by_name(
        map(
            project_fact,
            dict.fromkeys(measure.fact for measure in base_measures.values()),
        )
    )
    if lookup_dimensions:
        partial_sums_df = partial_sums_df.groupBy(*date_exprs, *natural_keys).agg(
            *(F.sum(name).alias(name) for name in base_measures)
        )
    for dimension in lookup_dimensions:
        join_keys = (
            F.col(name).alias(alias)
            for alias, name in _natural_key_aliases(dimension).items()
        )
        attribute_cols = [name for name in attributes if ATTRIBUTES[name] is dimension]
        partial_sums_df = lookup(
            partial_sums_df,
            dimension.matchable(lake).select(*join_keys, *attribute_cols),
            [*_natural_key_aliases(dimension)],
        )
    return partial_sums_df


def _natural_key_aliases(dimension: Dimension) -> dict[str, str]:
    """Alias natural key columns to distinguish them from attributes, which are null if unmatched."""
    return {f"{dimension.name}_{name}": name for name in dimension.natural_key}


def _build_partition_filter(date_filters: Filters, span: Span | None) -> Column:
    """Build a partition-pruning predicate for the fact rows that contribute to any output row."""
    if span is None or not date_filters:
        return _matches_date_filters(_fact_date(), date_filters)
    month_offsets = F.sequence(
        F.lit(0), 12 - F.month(_fact_date()) if span == "ytd" else F.lit(span - 1)
    )
    return F.exists(
        month_offsets,
        lambda offset: _matches_date_filters(
            F.add_months(_fact_date(), offset), date_filters
        ),
    )


def _matches_date_filters(date_col: Column, date_filters: Filters) -> Column:
    date_exprs = _date_attributes(date_col)
    predicates = (
        date_exprs[name].isin(list(values)) for name, values in date_filters.items()
    )
    return reduce(and_, predicates, F.lit(True))


def _is_date_attribute(attribute: str) -> bool:
    return ATTRIBUTES[attribute] is dimensions.DATE


def _fact_date() -> Column:
    return F.when(dates.key_in_calendar(DATE_KEY), dates.key_to_date(DATE_KEY))


def _date_attributes(date_col: Column) -> dict[str, Column]:
    return {**dates.calendar_attributes(date_col), PERIOD: F.trunc(date_col, "month")}
