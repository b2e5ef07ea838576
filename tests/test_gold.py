"""Test gold tables against hand-calculated results, including incremental loads."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from stockstrata import Lake
from stockstrata.gold import dimensions, facts, variants
from stockstrata.gold.history import product_history
from stockstrata.gold.increments import merge_sales, upsert_products
from stockstrata.gold.jobs import (
    fact_demand_forecast,
    fact_inventory,
    fact_purchase_order,
)
from stockstrata.gold.model import Fact
from stockstrata.gold.store import rebuild_fact, write_missing_tables
from stockstrata.kpi.accuracy import customer_scorecard
from stockstrata.plans.replay import replay_demand
from stockstrata.silver import jobs as silver
from tests.comparison import collect_sorted_tuples
from tests.landing import material
from tests.stops import FAILURE_POINTS, stopped


def make_sales_row(period: str, quantity: str, market: str = "DE") -> dict:
    return {"material": "1", "market": market, "period": period, "actual_qty": quantity}


def test_every_fact_matches_declared_schema(spark, empty_landing):
    lake = Lake(spark, empty_landing)
    variant_facts = [
        value for value in vars(variants).values() if isinstance(value, Fact)
    ]
    for fact in (*facts.FACTS, *variant_facts):
        assert lake.fact(fact).dtypes == list(fact.schema.items()), fact.name


def test_stock_is_valued_once_at_plant_unit_cost(spark, landing):
    stock_key = {"matnr": "1", "werks": "P1", "lgort": "S1"}
    landing.add(
        "stock_levels",
        {"tabname": "MARD", **stock_key, "labst": "6", "insme": "1", "speme": "n/a"},
        {"tabname": "MCHB", **stock_key, "werks": "P3", "charg": "B1", "cspem": "2"},
    )
    landing.add(
        "valuation",
        {"tabname": "MBEW", "matnr": "01", "bwkey": "P1", "stprs": "10", "peinh": "3"},
        {"tabname": "MBEW", "matnr": "01", "bwkey": "P2", "stprs": "99", "peinh": "1"},
    )
    stock_df = fact_inventory(spark, landing.dir, run_date=date(2026, 3, 5))
    result_df = stock_df.selectExpr(
        "batch_code",
        "batch_key = -1",
        "date_key",
        "total_stock_qty",
        "total_stock_value",
    )
    assert collect_sorted_tuples(result_df) == [
        ("B1", False, 20260305, 2, 0),
        ("NO_BATCH", True, 20260305, 7, Decimal("23.333333")),
    ]


def test_order_item_uses_header_date_and_is_retained_without_header(spark, landing):
    item_key = {"ebeln": "45", "ebelp": "10"}
    landing.add("ekko", {"ebeln": "45 ", "lifnr": "7", "aedat": "20250102"})
    landing.add(
        "ekpo",
        {**item_key, "menge": "10", "netpr": "2.5", "aedat": "20250909"},
        {"ebeln": "46", "ebelp": "10", "menge": "1"},
    )
    landing.add("ekbe", {**item_key, "menge": "8"}, {**item_key, "menge": "4"})
    orders_df = fact_purchase_order(spark, landing.dir)
    assert collect_sorted_tuples(
        orders_df, "ebeln", "date_key", "open_quantity", "net_order_value"
    ) == [
        ("45", 20250102, -2, 25),
        ("46", None, 1, 0),
    ]


def test_product_history_uses_utc_dates_regardless_of_session_timezone(
    spark, sql_settings, landing
):
    sql_settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    for day, group in enumerate(["G1", "G1", "G2", "G1"], start=1):
        landing.add(
            "mara", {"matnr": "1", "matkl": group}, loaded=f"2025-01-0{day}T23:30"
        )
    history_df = product_history(spark, landing.dir)
    assert collect_sorted_tuples(
        history_df, "effective_from_date", "effective_to_date", "matkl"
    ) == [
        (date(2025, 1, 1), date(2025, 1, 2), "G1"),
        (date(2025, 1, 3), date(2025, 1, 3), "G2"),
        (date(2025, 1, 4), None, "G1"),
    ]


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_product_upsert_retry_preserves_surrogate_keys(
    spark, landing, warehouse_dir, moment
):
    landing.add(
        "mara", {"matnr": "1", "matkl": "old"}, {"matnr": "2"}, loaded="2024-01-01"
    )
    lake = Lake(spark, landing.dir, warehouse_dir)
    write_missing_tables(lake, [dimensions.PRODUCT])
    original_keys = collect_sorted_tuples(
        lake.dimension(dimensions.PRODUCT), "matnr", "product_key"
    )

    landing.add(
        "mara", {"matnr": "1", "matkl": "new"}, {"matnr": "3"}, loaded="2025-01-01"
    )
    with stopped(moment, "dim_product"):
        upsert_products(spark, landing.dir, warehouse_dir)
    upsert_products(spark, landing.dir, warehouse_dir)

    products_df = lake.dimension(dimensions.PRODUCT)
    assert set(original_keys) < set(
        collect_sorted_tuples(products_df, "matnr", "product_key")
    )
    assert collect_sorted_tuples(products_df, "matnr", "matkl") == [
        (material(1), "new"),
        (material(2), None),
        (material(3), None),
        ("UNKNOWN", None),
    ]


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_sales_merge_retry_rewrites_only_changed_partitions(
    spark, landing, warehouse_dir, moment
):
    landing.add("mara", {"matnr": "1"})
    landing.add(
        "demand_actual", make_sales_row("202501", "1"), make_sales_row("202502", "2")
    )
    lake = Lake(spark, landing.dir, warehouse_dir)
    write_missing_tables(lake, [facts.DEMAND_ACTUAL])
    table = lake.warehouse.gold["fact_demand_actual"]
    january_files = table.read([20250101]).inputFiles()

    landing.add(
        "demand_actual",
        make_sales_row("202502", "20"),
        make_sales_row("x", "3", "FR"),
        loaded="2025-11-01",
    )
    with stopped(moment, table.name):
        merge_sales(spark, landing.dir, warehouse_dir)
    merge_sales(spark, landing.dir, warehouse_dir)

    customers_df = lake.dimension(dimensions.CUSTOMER)
    sales_df = table.read().drop("customer_id").join(customers_df, "customer_key")
    assert collect_sorted_tuples(
        sales_df, "date_key", "customer_id", "actual_quantity"
    ) == [
        (None, "FR", 3),
        (20250101, "DE", 1),
        (20250201, "DE", 20),
    ]
    assert table.read([20250101]).inputFiles() == january_files


def test_replay_applies_cutoff_and_writes_to_separate_directory(
    spark, landing, warehouse_dir
):
    landing.add(
        "demand_actual", make_sales_row("202501", "1"), loaded="2025-02-28T23:59:59"
    )
    corrected_row = make_sales_row("202501", "5")
    late_row = make_sales_row("202501", "7", "FR")
    landing.add("demand_actual", corrected_row, late_row, loaded="2025-03-01")
    restated_df = replay_demand(
        spark, landing.dir, warehouse_dir, cutoff=datetime(2025, 3, 1)
    )
    assert collect_sorted_tuples(restated_df) == [(date(2025, 1, 1), 1, 12, 0, 0, 1, 1)]
    assert Lake(spark, landing.dir, warehouse_dir).warehouse.path.names() == ["replay"]


def test_literal_unknown_market_matches_only_if_it_has_sales(spark, landing):
    forecast = {"material": "1", "period": "202501", "consensus_demand": "4"}
    landing.add(
        "demand_forecast", forecast | {"market": "UNKNOWN"}, forecast | {"market": "FR"}
    )
    assert (
        collect_sorted_tuples(fact_demand_forecast(spark, landing.dir), "customer_key")
        == [(None,)] * 2
    )
    scorecard_df = customer_scorecard(spark, landing.dir)
    assert collect_sorted_tuples(scorecard_df, "customer_id", "forecast_consensus") == [
        (None, 8)
    ]
    landing.add("demand_actual", make_sales_row("202501", "1", " UNKNOWN"))
    assert collect_sorted_tuples(
        fact_demand_forecast(spark, landing.dir), "customer_key"
    ) == [(None,), (-1,)]


def test_redelivered_schedule_lines_are_deduplicated(spark, landing):
    landing.add("ekpo", {"ebeln": "45", "ebelp": "10"})
    for _ in range(2):
        landing.deliver("eket.csv", "ebeln,ebelp,etenr,menge\n45,10,1,3\n45,10,2,4\n")
    assert collect_sorted_tuples(
        variants.purchase_orders_net(spark, landing.dir), "scheduled_qty"
    ) == [(7,)]


def test_sales_merge_updates_silver_and_new_customer_forecasts(
    spark, landing, warehouse_dir
):
    landing.add("demand_actual", make_sales_row("202501", "5"))
    landing.add(
        "demand_forecast", {"market": "FR", "period": "202501", "consensus_demand": "4"}
    )
    lake = Lake(spark, landing.dir, warehouse_dir)
    silver.demand_actual(spark, landing.dir, warehouse_dir)
    write_missing_tables(lake, [facts.DEMAND_ACTUAL, facts.DEMAND_FORECAST])

    corrected_row = make_sales_row("202501", "50")
    new_row = make_sales_row("202501", "8", "FR")
    landing.add("demand_actual", corrected_row, new_row, loaded="2025-11-01")
    merge_sales(spark, landing.dir, warehouse_dir)
    rebuilt_rows = collect_sorted_tuples(customer_scorecard(spark, landing.dir))
    assert [row[1:4] for row in rebuilt_rows] == [("DE", 50, 0), ("FR", 8, 4)]
    assert (
        collect_sorted_tuples(customer_scorecard(spark, landing.dir, warehouse_dir))
        == rebuilt_rows
    )
    assert collect_sorted_tuples(
        rebuild_fact(lake, facts.DEMAND_ACTUAL), "actual_quantity"
    ) == [(8,), (50,)]
