"""Tests that streaming output is independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from stockstrata import Lake
from stockstrata.storage.warehouse import Warehouse
from stockstrata.streaming.demand import track_budget_attainment
from stockstrata.streaming.extracts import append_extracts, ingest_folders
from stockstrata.streaming.purchasing import (
    track_daily_receipts,
    track_open_quantity,
    upsert_order_items,
)
from tests.comparison import collect_sorted_tuples
from tests.landing import write_plain_files
from tests.stops import stopped

# For each job: its streaming sources, the first and last tables it writes, and its SQL query name.
STREAMS = {
    append_extracts: (["extract_files"], ["eket"], "appended_files"),
    upsert_order_items: (["ekpo"], ["order_items_changes"], "upserted_order_items"),
    track_open_quantity: (
        ["ekbe"],
        ["moved_items_changes", "open_quantity_changes"],
        "open_quantities",
    ),
    track_daily_receipts: (
        ["ekbe"],
        ["posted_items_changes", "daily_receipts_changes"],
        "daily_receipts",
    ),
    track_budget_attainment: (
        ["demand_actual", "demand_forecast"],
        ["arrived_cells_changes", "market_attainment_changes"],
        "market_attainment",
    ),
}
NUM_LOADS = 3


def test_backlog_is_split_into_batches_with_schema_evolution(
    spark, landing, warehouse_dir
):
    landing.deliver("plan.csv", "a\n1\n")
    landing.deliver("plan.csv", "B,A\nx,2\n")
    append_extracts(spark, landing.dir, warehouse_dir, batch_bytes=1)
    bronze_df = Warehouse(spark, warehouse_dir).bronze["plan"].read()
    assert collect_sorted_tuples(bronze_df, "a", "b") == [("1", None), ("2", "x")]
    assert len(set(collect_sorted_tuples(bronze_df, "load_batch"))) == 2


def test_stream_without_input_returns_empty_table(spark, tmp_path):
    (tmp_path / "ekpo.parquet").mkdir()
    assert upsert_order_items(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("job", [track_open_quantity, track_daily_receipts])
def test_order_items_are_read_once_across_micro_batches(
    spark, sql_settings, landing, job
):
    sql_settings({"spark.sql.shuffle.partitions": "2"})
    item = {"ebeln": "45", "ebelp": "10", "menge": "2"}
    landing.add("ekpo", item)
    for document_number in "123":
        landing.add("ekbe", item | {"belnr": document_number, "budat": "20250101"})
    with patch.object(
        Lake, "silver", autospec=True, side_effect=Lake.silver
    ) as silver_spy:
        result_df = job(spark, landing.dir, batch_bytes=1)
    assert silver_spy.call_count == 1 and collect_sorted_tuples(
        result_df, "movement_count"
    ) == [(3,)]


def test_late_arriving_sale_updates_only_its_market_and_month(
    spark, landing, warehouse_dir
):
    market_periods = [
        (market, period) for market in ("DE", "FR") for period in ("202501", "202502")
    ]
    sales = [
        {"material": "1", "market": m, "period": p, "actual_qty": "5"}
        for m, p in market_periods
    ]
    landing.add("demand_actual", *sales)
    track_budget_attainment(spark, landing.dir, warehouse_dir)
    landing.add("demand_actual", sales[0] | {"actual_qty": "7"}, loaded="2025-07-01")
    track_budget_attainment(spark, landing.dir, warehouse_dir)
    assert spark.table("warehouse_gold.market_attainment_changes").count() == 5
    result_df = spark.table("warehouse_gold.market_attainment")
    assert collect_sorted_tuples(result_df, "actual_quantity") == [
        (5,),
        (5,),
        (5,),
        (7,),
    ]


def test_plain_files_are_ingested_exactly_once_and_all_reported(
    spark, tmp_path, warehouse_dir
):
    initial_files = {
        "erp/plan.csv": "a\n1\n",
        "erp/_b.csv": "x,y\n1\n1,2,3\n",
        "erp/void.csv": "",
    }
    new_files = {
        "ibp/2025/PLAN.csv": "b,a\nx,2\n",
        "erp/.log": "ok",
        "mapping/m.csv": "a\n1\n",
    }
    landing_dir = write_plain_files(tmp_path / "landing", initial_files)
    with stopped("after", "plan"):
        ingest_folders(spark, landing_dir, warehouse_dir)
    write_plain_files(tmp_path / "landing", new_files)
    for _ in range(2):
        assert collect_sorted_tuples(
            ingest_folders(spark, landing_dir, warehouse_dir, batch_files=2)
        ) == [
            ("erp/.log", ".log", "not_csv", None, 0, 0, None, None),
            ("erp/_b.csv", "_b.csv", "loadable", "_b", 2, 3, 1, 1),
            ("erp/plan.csv", "plan.csv", "loadable", "plan", 1, 1, 0, 0),
            ("erp/void.csv", "void.csv", "empty", None, 0, 0, None, None),
            ("ibp/2025/PLAN.csv", "PLAN.csv", "loadable", "plan", 1, 2, 0, 0),
            ("mapping/m.csv", "m.csv", "loadable", None, 0, 0, 0, 0),
        ]
    assert collect_sorted_tuples(spark.table("warehouse_bronze.plan"), "a", "b") == [
        ("1", None),
        ("2", "x"),
    ]


def test_packed_and_plain_files_are_appended_to_the_same_table(
    spark, landing, warehouse_dir
):
    landing.deliver("plan.csv", "a\n1\n")
    write_plain_files(landing.path, {"erp/plan.csv": "a\n2\n3\n"})
    report_df = append_extracts(spark, landing.dir, warehouse_dir)
    assert collect_sorted_tuples(report_df, "table_name", "record_count") == [
        ("plan", 1),
        ("plan", 2),
    ]
