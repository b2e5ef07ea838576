"""Check physical plans for performance problems that small test datasets would not reveal."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from stockstrata import Lake
from stockstrata.cli import find_jobs
from stockstrata.gold import fact_rows, facts
from stockstrata.gold.store import write_facts
from stockstrata.kpi.lags import lag_analysis
from stockstrata.kpi.operations import cross_process
from stockstrata.kpi.scorecards import any_grain
from stockstrata.silver import tables as silver
from stockstrata.storage.table import Table
from tests.comparison import get_physical_plan

REPORTS = {
    name: job
    for name, job in find_jobs().items()
    if name.startswith(("kpi.", "supply."))
}


@pytest.fixture
def lake(spark, small_landing, sql_settings) -> Lake:
    """A lake with automatic broadcast joins disabled to simulate large tables."""
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return Lake(spark, small_landing)


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_unscalable_operators(lake, small_landing, name):
    plan = get_physical_plan(REPORTS[name](lake.spark, small_landing))
    assert not re.findall("SinglePartition|Cartesian|NestedLoop|Broadcast|Python", plan)


def test_deduplication_partially_aggregates_before_single_shuffle(lake):
    operators = [
        op for op in get_plan_operators(lake.silver(silver.MCHBH)) if op != "Project"
    ]
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_source_filter_is_pushed_down_to_scan(lake):
    assert "EqualTo(tabname,MARD)" in get_physical_plan(lake.silver(silver.MARD))


def test_facts_prune_long_text_columns(lake):
    assert "txz01" not in get_physical_plan(lake.fact(facts.PURCHASE_ORDER))
    assert "ktextlos" not in get_physical_plan(lake.fact(facts.RELEASE_EXTERN))


def test_order_items_join_deliveries_without_extra_shuffle(lake):
    assert get_plan_operators(fact_rows.order_items(lake)).count("Exchange") == 2


def test_date_filters_do_not_reparse_dates(spark, small_landing):
    conditions = re.findall(
        r"^Condition : .*", get_physical_plan(lag_analysis(spark, small_landing)), re.M
    )
    assert conditions and not any("RLIKE" in condition for condition in conditions)


def test_cross_process_joins_products_once_and_skips_valuation(lake, small_landing):
    report_df = cross_process(lake.spark, small_landing)
    assert "valuation" not in get_physical_plan(report_df)
    # Three joins: order items to deliveries, order items to headers, and totals to products.
    assert get_plan_operators(report_df).count("SortMergeJoin") == 3


def test_measures_are_aggregated_before_dimension_join(lake, small_landing):
    operators = get_plan_operators(
        any_grain(lake.spark, small_landing, None, ["fca_consensus", "defect_rate"])
    )
    assert operators.count("SortMergeJoin") == 1


def test_order_fact_cleanses_sources_once_and_resolves_header_keys_before_item_join(
    lake,
):
    plans = []
    with patch.object(
        Table, "overwrite", lambda _, df, __: plans.append(get_physical_plan(df))
    ):
        write_facts(lake, [facts.PURCHASE_ORDER])
    assert not re.search(r"(ekpo|ekko|mara)\.parquet", plans[0])
    header_shuffle_pattern = (
        r"Exchange\nInput (.*)\nArguments: .*(?:supplier_id|currency_code)"
    )
    shuffle_inputs = re.findall(header_shuffle_pattern, plans[0])
    assert shuffle_inputs and not any("ebelp" in columns for columns in shuffle_inputs)
