"""Tests for evaluating measures by grain, with filters and over time windows."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from stockstrata import Lake
from stockstrata.gold.facts import DEMAND_ACTUAL
from stockstrata.gold.store import write_missing_tables
from stockstrata.kpi.scorecards import any_grain
from stockstrata.kpi.semantic_model import evaluate_measures
from tests.comparison import collect_sorted_tuples

SALES = "total_sales_history"


@pytest.fixture
def lake(spark, landing) -> Lake:
    landing.add("mara", {"matnr": "1", "matkl": "G1"}, {"matnr": "2", "matkl": "G2"})
    sales = [
        ("1", "DE", "202412", "1"),
        ("1", "DE", "202501", "10"),
        ("2", "FR", "202501", "30"),
        ("9", "DE", "202503", "100"),
    ]
    columns = ("material", "market", "period", "actual_qty")
    landing.add("demand_actual", *(dict(zip(columns, sale)) for sale in sales))
    forecast = {
        "material": "1",
        "market": "DE",
        "period": "202501",
        "consensus_demand": "8",
    }
    landing.add("demand_forecast", forecast | {"ibp_consensus_forecast": "9"})
    landing.add(
        "qals",
        {"prueflos": "1", "matnr": "1", "ersteldat": "20250115", "losmenge": "4"},
    )
    return Lake(spark, landing.dir)


def test_facts_join_on_shared_attributes_and_unmatched_rows_group_under_null(lake):
    measures = [SALES, "fca_consensus", "inspection_lot_qty"]
    assert collect_sorted_tuples(
        evaluate_measures(lake, measures, ["matkl"], {"year": [2025]})
    ) == [
        (None, 100, 0.0, 0),
        ("G1", 10, 0.8, 4),
        ("G2", 30, 0.0, 0),
    ]


def test_filters_apply_to_attributes_outside_the_grain(lake):
    filters = {"customer_id": ["DE"], "month_name": ["December", "January"]}
    assert collect_sorted_tuples(
        evaluate_measures(lake, [SALES, "fca_lag3"], filters=filters)
    ) == [(11, None)]


def test_date_filter_prunes_partitions(lake):
    write_missing_tables(lake, [DEMAND_ACTUAL])
    (december_file,) = (
        lake.warehouse.gold[DEMAND_ACTUAL.name].read([20241201]).inputFiles()
    )
    # Corrupt the December file so the query fails unless its partition is pruned.
    Path(december_file.removeprefix("file://")).write_bytes(b"not Parquet")
    assert collect_sorted_tuples(
        evaluate_measures(lake, [SALES], filters={"year": [2025]})
    ) == [(140,)]
    ytd_df = evaluate_measures(
        lake, [SALES], ["period_date"], {"month_number": [3]}, "ytd"
    )
    assert collect_sorted_tuples(ytd_df) == [(date(2025, 3, 1), 140)]


@pytest.mark.parametrize(
    ("span", "filters", "totals"),
    [
        ("ytd", {"period_date": [date(2025, 3, 1)]}, [140]),
        (12, {"year": [2025]}, [41, 141]),
        (2, {"month_name": ["January"], "customer_id": ["DE"]}, [11]),
    ],
)
def test_date_filters_select_rows_without_truncating_windows(
    lake, span, filters, totals
):
    result_df = evaluate_measures(lake, [SALES], ["period_date"], filters, span)
    assert [total for _, total in collect_sorted_tuples(result_df)] == totals


def test_unfiltered_total_includes_undated_rows(spark, lake, landing):
    landing.add(
        "demand_actual",
        {"actual_qty": "1000"},
        {"period": "205201", "actual_qty": "2000"},
    )
    assert collect_sorted_tuples(
        any_grain(spark, landing.dir, measures=[SALES], grain=[])
    ) == [(3141,)]


def test_ibp_consensus_accuracy_is_a_separate_measure(lake):
    filters = {"year": [2025], "matkl": ["G1"]}
    result_df = evaluate_measures(
        lake, ["fca_consensus", "fca_ibp_consensus"], [], filters
    )
    assert collect_sorted_tuples(result_df) == [(0.8, 0.9)]


def test_non_batch_stock_maps_to_the_unknown_batch(lake, landing):
    non_batch_stock = {"tabname": "MARD", "labst": "1"}
    batch_stock = {"tabname": "MCHB", "charg": "B", "clabs": "2"}
    landing.add(
        "stock_levels",
        {"matnr": "1"} | non_batch_stock,
        {"matnr": "1"} | batch_stock,
        batch_stock,
    )
    stock_df = evaluate_measures(lake, ["stock_qty"], ["matkl", "batch_code"])
    assert collect_sorted_tuples(stock_df) == [
        (None, None, 2),
        ("G1", "B", 2),
        ("G1", "NO_BATCH", 1),
    ]


@pytest.mark.parametrize(("span", "totals"), [("ytd", [1, 40, 140]), (2, [1, 41, 100])])
def test_time_windows_use_calendar_months(lake, span, totals):
    months = [date(2024, 12, 1), date(2025, 1, 1), date(2025, 3, 1)]
    result_df = evaluate_measures(lake, [SALES], ["period_date", "quarter"], span=span)
    assert collect_sorted_tuples(result_df, "period_date", SALES) == list(
        zip(months, totals)
    )


@pytest.mark.parametrize(
    ("measure", "grain", "span", "reason"),
    [
        ("profit", [], None, "measures must be among"),
        (SALES, ["colour"], None, "attributes must be among"),
        (SALES, ["supplier_id"], None, "no relationship"),
        ("order_value", ["year"], None, "across values of currency_code"),
        ("month_end_stock_qty", ["year"], None, "across values of period_date"),
        ("month_end_stock_qty", ["period_date"], "ytd", "across values of period_date"),
        (SALES, ["year"], "ytd", "finest date"),
        (SALES, ["period_date"], 0, "number of months"),
    ],
)
def test_rejects_invalid_measure_request(lake, measure, grain, span, reason):
    with pytest.raises(ValueError, match=reason):
        evaluate_measures(lake, [measure], grain, span=span)
