"""Test table builds and merges for large inputs."""

from __future__ import annotations

import re

import pytest

from stockstrata import Lake
from stockstrata.gold import dimensions, facts, store, variants
from stockstrata.gold.model import resolve_surrogate_keys
from stockstrata.operators import sizing
from stockstrata.plans import refresh
from stockstrata.storage.table import Table
from tests.comparison import get_physical_plan, collect_sorted_tuples
from tests.landing import parse_utc

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def writes(spark, monkeypatch) -> dict[str, tuple[str, str | None]]:
    """Treat small inputs as large and record the plan and split size of each table's last write."""
    monkeypatch.setattr(sizing, "SPLIT_BYTES", 1024)
    recorded_writes, original_stage = {}, Table.stage

    def record_write(table, df, *partition_by):
        recorded_writes[table.name] = get_physical_plan(df), spark.conf.get(
            MAX_PARTITION_BYTES_KEY, None
        )
        return original_stage(table, df, *partition_by)

    monkeypatch.setattr(Table, "stage", record_write)
    return recorded_writes


def make_forecast_snapshot_row(
    material: str, target_period: str, forecast: str
) -> dict[str, str]:
    key = {"material": material, "market": "DE", "target_period": target_period}
    return key | {"snapshot_period": "202412", "consensus_forecast": forecast}


@pytest.fixture
def lake(spark, landing, warehouse_dir) -> Lake:
    landing.add("mara", {"matnr": "1"})
    landing.add("demand_actual", {"material": "1", "market": "DE", "period": "202501"})
    snapshots = (
        make_forecast_snapshot_row("1", "202501", "5"),
        make_forecast_snapshot_row("2", "202502", "6"),
        make_forecast_snapshot_row("1", "202503", "7"),
    )
    landing.add(
        "demand_forecast_snapshot",
        *snapshots,
        make_forecast_snapshot_row("3", "none", "8"),
    )
    return Lake(spark, landing.dir, warehouse_dir)


def test_monthly_fact_is_written_without_shuffle_by_date(lake, writes):
    fact = facts.FORECAST_SNAPSHOT
    expected = collect_sorted_tuples(lake.fact(fact))
    assert collect_sorted_tuples(store.rebuild_fact(lake, fact)) == expected
    plan, split_size = writes[fact.name]
    assert "REBALANCE" not in plan and split_size == "1024"
    assert lake.spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


def test_dimensions_read_raw_rows_in_small_splits(lake, writes):
    store.write_missing_tables(lake, facts.DEMAND_ACTUAL.dimensions)
    assert [split_size for _, split_size in writes.values()] == ["1024"] * 2


def test_missing_tables_use_zstd_compression_for_large_inputs(lake, writes):
    store.write_missing_tables(lake, [facts.DEMAND_ACTUAL])
    files = [
        path
        for table in lake.warehouse.gold.tables()
        for path in table.read().inputFiles()
    ]
    assert files and all(path.endswith(".zstd.parquet") for path in files)


def test_large_build_limits_partition_coalescing_to_avoid_spill(
    lake, writes, sql_settings
):
    # Limit coalescing by size alone, as happens when the input is large enough to use every core.
    sql_settings({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
    with lake.building():
        df = (
            lake.spark.range(2_000_000)
            .selectExpr("xxhash64(id) AS key")
            .repartition("key")
        )
        assert df.rdd.getNumPartitions() > 1
    assert (
        lake.spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None)
        is None
    )


def test_every_refresh_stage_reads_small_splits(spark, landing, writes, monkeypatch):
    split_sizes = []
    stub_stages = dict.fromkeys(
        refresh.STAGES,
        lambda _: split_sizes.append(spark.conf.get(MAX_PARTITION_BYTES_KEY, None)),
    )
    monkeypatch.setattr(refresh, "STAGES", stub_stages)
    refresh.full_refresh(spark, landing.dir)
    assert split_sizes == ["1024"] * len(stub_stages)


DEMAND_FACTS = (
    *(facts.DEMAND_ACTUAL, facts.DEMAND_FORECAST, facts.FORECAST_SNAPSHOT),
    variants.with_unknown_members(facts.DEMAND_FORECAST),
)


@pytest.fixture
def demand_lake(lake, landing) -> Lake:
    """Synthetic demand with duplicates, corrections, and unnormalized, unknown or null keys."""
    base_key = {"material": "1", "market": "DE"}
    materials = [{"material": code} for code in (" 001", "9", None)]
    markets = [{"market": code} for code in ("DE ", "UNKNOWN", "", None)]
    series_keys = [
        base_key | override
        for override in ({}, {}, *materials, *markets, dict.fromkeys(base_key))
    ]
    for table, period_columns, measure in (
        ("demand_actual", ["period"], "actual_qty"),
        ("demand_forecast", ["period"], "consensus_demand"),
        (
            "demand_forecast_snapshot",
            ["target_period", "snapshot_period"],
            "consensus_forecast",
        ),
    ):
        months = [
            dict.fromkeys(period_columns, month) | {measure: "2"}
            for month in ("202502", "none")
        ]
        landing.add(table, *(key | month for key in series_keys for month in months))
        landing.add(table, base_key | months[0] | {measure: "3"}, loaded="2025-07-01")
    store.write_missing_tables(lake, facts.DEMAND_ACTUAL.dimensions)
    return lake


@pytest.mark.parametrize("fact", DEMAND_FACTS, ids=lambda fact: fact.name)
def test_demand_is_shuffled_once_to_join_large_dimensions(
    demand_lake, writes, sql_settings, fact
):
    expected = collect_sorted_tuples(demand_lake.fact(fact))
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert collect_sorted_tuples(store.rebuild_fact(demand_lake, fact)) == expected

    sql_settings({"spark.sql.adaptive.enabled": "false"})
    store.rebuild_fact(demand_lake, fact)
    # The operators after this join handle rows with a null natural key.
    plan_prefix = writes[fact.name][0].partition(") ShuffledHashJoin")[0]
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*(?:date_key|_qty|consensus|version).*)", plan_prefix
    )
    assert len(shuffle_inputs) == 1 and "date_key" not in shuffle_inputs[0]


def test_forecasts_are_shuffled_before_version_structs_are_built(demand_lake, writes):
    fact = facts.DEMAND_FORECAST
    expected = collect_sorted_tuples(demand_lake.fact(fact))
    assert collect_sorted_tuples(store.rebuild_fact(demand_lake, fact)) == expected
    (shuffle_input,) = re.findall(
        r"\) Exchange\nInput (.*(?:budget|version).*)", writes[fact.name][0]
    )
    assert "ingestion_ts" in shuffle_input


@pytest.fixture
def stock_lake(spark, landing, warehouse_dir) -> Lake:
    """Synthetic stock history with duplicates, corrections, and unnormalized or null keys."""
    base_key = {"matnr": "1", "lfgja": "2025", "lfmon": "3"}
    unnormalized_key = {"matnr": " 001", "lfgja": "+2025", "lfmon": "03"}
    location_stock = base_key | {
        "tabname": "MARDH",
        "werks": "A",
        "lgort": "1",
        "labst": "2",
    }
    batch_stock = base_key | {
        "tabname": "MCHBH",
        "werks": "A",
        "lgort": "1",
        "charg": "B",
        "clabs": "3",
    }
    price = base_key | {"tabname": "MBEWH", "bwkey": "A", "verpr": "5", "peinh": "10"}
    overrides = [
        {},
        {},
        {"lfmon": "4"},
        {"lfmon": "13"},
        {"lfgja": "n/a"},
        {"matnr": None},
    ]
    landing.add("mara", {"matnr": "1"})
    landing.add(
        "stock_levels",
        *(
            row | override
            for row in (location_stock, batch_stock)
            for override in overrides
        ),
    )
    landing.add(
        "stock_levels",
        batch_stock | {"tabname": "MCHB"},
        batch_stock | {"charg": None, "werks": "Z"},
    )
    landing.add("valuation", *(price | override for override in overrides))
    landing.add(
        "stock_levels",
        batch_stock | unnormalized_key | {"clabs": "4"},
        loaded="2025-07-01",
    )
    landing.add(
        "valuation",
        price | unnormalized_key | {"bwkey": "A ", "verpr": "7"},
        loaded="2025-07-01",
    )
    lake = Lake(spark, landing.dir, warehouse_dir)
    store.write_missing_tables(lake, facts.MONTH_END_STOCK.dimensions)
    return lake


def test_stock_history_price_join_reuses_cleansing_shuffle(
    stock_lake, sql_settings, monkeypatch
):
    base_fact = facts.MONTH_END_STOCK
    stock_facts = (
        base_fact,
        variants.MONTH_END_STOCK_PER_UNIT,
        variants.with_unknown_members(base_fact),
    )
    expected = [collect_sorted_tuples(stock_lake.fact(fact)) for fact in stock_facts]
    monkeypatch.setattr(sizing, "SPLIT_BYTES", 1024)
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert [
        collect_sorted_tuples(stock_lake.fact(fact)) for fact in stock_facts
    ] == expected

    # Disable AQE because adaptive plans only show reused exchanges after execution.
    sql_settings({"spark.sql.adaptive.enabled": "false"})
    stock_df = stock_lake.fact(base_fact, [dimensions.BATCH])
    march_df = stock_df.where("date_key = 20250331 AND total_stock_value > 0")
    assert collect_sorted_tuples(march_df, "tabname", "total_stock_value") == [
        ("MARDH", 14),
        ("MCHBH", 28),
    ]
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", get_physical_plan(stock_df))
    # Besides the three raw tables, only the batch stock and the batch dimension are shuffled.
    assert (
        sorted("ingestion_ts" in columns for columns in shuffle_inputs)
        == [False] * 2 + [True] * 3
    )


def test_largest_dimension_is_joined_before_other_keys_are_added(
    spark, small_landing, sql_settings
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lake = Lake(spark, small_landing)
    lots_df = facts.RELEASE_EXTERN.rows(lake)
    keyed_df = resolve_surrogate_keys(
        lots_df, [dimensions.PRODUCT, dimensions.BATCH], lake
    )
    assert keyed_df.columns == [*lots_df.columns, "product_key", "batch_key"]
    batch_shuffle_pattern = r"Exchange\nInput (.*prueflos.*)\nArguments: .*batch_code"
    (shuffle_input,) = re.findall(batch_shuffle_pattern, get_physical_plan(keyed_df))
    assert "product_key" not in shuffle_input


def test_small_customer_dimension_is_broadcast_despite_large_sales_history(
    lake, landing, sql_settings
):
    sales = (
        {"material": str(n), "market": "DE", "period": "202501"} for n in range(200_000)
    )
    landing.add("demand_actual", *sales)
    store.write_missing_tables(lake, facts.FORECAST_SNAPSHOT.dimensions)
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    assert "SortMergeJoin LeftOuter" not in get_physical_plan(
        lake.fact(facts.FORECAST_SNAPSHOT)
    )


def test_missing_dimensions_reuse_cleansed_fact_sources(lake, writes):
    store.write_missing_tables(lake, [facts.PURCHASE_ORDER])
    assert dimensions.UOM.name in writes
    assert not any(
        re.search(r"(ekpo|ekko|mara)\.parquet", plan) for plan, _ in writes.values()
    )
