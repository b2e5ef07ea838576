"""Test the full refresh and the downstream jobs that run on the refreshed warehouse."""

from __future__ import annotations

import json
from contextlib import suppress
from datetime import date
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from stockstrata import Lake
from stockstrata.gold.dimensions import CUSTOMER
from stockstrata.gold.facts import DEMAND_ACTUAL, FACTS
from stockstrata.kpi.accuracy import customer_scorecard
from stockstrata.layout.upkeep import optimize_gold
from stockstrata.plans import refresh
from stockstrata.quality.contents import warehouse_inventory
from stockstrata.quality.references import dimension_uniqueness, relationships
from stockstrata.quality.sources import reject_counts
from tests.comparison import collect_sorted_tuples
from tests.landing import write_plain_files
from tests.stops import stopped

PLAIN_FILES = {
    "ibp/Demand_Actual.csv": "Material,Market,Period,Actual Qty\n1,DE,202501,80\n",
    "ibp/demand_forecast.csv": "period,market,material,consensus_demand\n202502,DE,01,100\n",
    "erp/MARD.csv": "MATNR,WERKS,LABST,INSME\n1,P1,5,n/a\n",
}
TECHNICAL_EXPORT = {
    "ibp/Demand_Actual.csv": "Prd-Code,Sold To#,Bucket,KF_1\n1,DE,202502,100\n"
}
MAPPING_SHEET = {
    "mapping/sheet.csv": "source_table,source_column,business_name,include_in_gold\n"
    "demand_actual,Prd-Code,material,1\ndemand_actual,Sold To#,market,1\n"
    "demand_actual,Bucket,period,1\ndemand_actual,KF_1,sales_history,1\n"
}


@pytest.fixture(scope="module")
def refreshed(spark, odd_landing, tmp_path_factory) -> Lake:
    """A warehouse whose refresh was interrupted during the gold build and then resumed."""
    warehouse_path = str(tmp_path_factory.mktemp("refreshed"))
    with stopped("before", "dim_storage"):
        refresh.full_refresh(spark, odd_landing, warehouse_path)
    refresh.full_refresh(spark, odd_landing, warehouse_path)
    return Lake(spark, odd_landing, warehouse_path)


def test_quality_checks_detect_duplicate_and_dangling_keys(
    spark, landing, warehouse_dir
):
    landing.add("demand_actual", *({"market": market} for market in ("DE", "FR", "IT")))
    lake = Lake(spark, landing.dir, warehouse_dir)
    lake.warehouse.gold[DEMAND_ACTUAL.name].overwrite(lake.fact(DEMAND_ACTUAL))
    # Corrupt the dimension: drop FR and add AT with the same surrogate key as DE.
    customers_df = lake.dimension(CUSTOMER).where("customer_id != 'FR'")
    duplicate_key_df = customers_df.where("customer_id = 'DE'").withColumn(
        "customer_id", F.lit("AT")
    )
    lake.warehouse.gold[CUSTOMER.name].overwrite(customers_df.union(duplicate_key_df))

    dangling_df = relationships(spark, landing.dir, warehouse_dir).where(
        "dangling_rows > 0"
    )
    violations = collect_sorted_tuples(
        dangling_df, "fact_name", "dimension_name", "duplicate_keys", "dangling_rows"
    )
    assert violations == [(DEMAND_ACTUAL.name, CUSTOMER.name, 1, 1)]
    counts_df = dimension_uniqueness(spark, landing.dir, warehouse_dir)
    assert collect_sorted_tuples(counts_df.where("member_count != distinct_keys")) == [
        (CUSTOMER.name, 4, 3, 4, 1)
    ]


def test_failed_refresh_resumes_only_with_same_inputs_and_options(
    spark, landing, warehouse_dir
):
    def run_stages(failing_stage: str | None = None, **options) -> list[str]:
        stages = {
            name: Mock(side_effect=OSError if name == failing_stage else None)
            for name in "abc"
        }
        with patch.dict(refresh.STAGES, stages, clear=True):
            with patch.object(refresh, "customer_scorecard"), suppress(OSError):
                refresh.full_refresh(spark, landing.dir, warehouse_dir, **options)
        return [name for name, stage in stages.items() if stage.called]

    assert run_stages(failing_stage="b") == ["a", "b"]
    assert run_stages() == ["b", "c"]
    assert run_stages(failing_stage="c") == ["a", "b", "c"]
    landing.add("mara", {"matnr": "1"})
    assert run_stages(failing_stage="c") == ["a", "b", "c"]
    for quantity in "12":
        write_plain_files(landing.path, {"erp/march.csv": f"trame\n{quantity}\n"})
        assert run_stages(failing_stage="c") == ["a", "b", "c"]
    assert run_stages(run_date=date(2026, 1, 31)) == ["a", "b", "c"]


def test_report_runs_with_only_plain_csv_inputs(spark, tmp_path):
    scorecard_df = customer_scorecard(spark, write_plain_files(tmp_path, PLAIN_FILES))
    assert collect_sorted_tuples(scorecard_df) == [(2025, "DE", 80, 100, 0, 0.75, None)]


def test_second_refresh_from_plain_files_overwrites_the_first(
    spark, tmp_path, warehouse_dir
):
    landing_dir = write_plain_files(tmp_path / "landing", PLAIN_FILES)
    refresh.full_refresh(spark, landing_dir, warehouse_dir)
    write_plain_files(tmp_path / "landing", TECHNICAL_EXPORT | MAPPING_SHEET)
    scorecard_df = refresh.full_refresh(spark, landing_dir, warehouse_dir)
    assert collect_sorted_tuples(scorecard_df) == [(2025, "DE", 100, 100, 0, 1.0, None)]
    assert collect_sorted_tuples(
        spark.table("warehouse_gold.fact_inventory"), "total_stock_qty"
    ) == [(5,)]

    rejects_df = reject_counts(spark, landing_dir, warehouse_dir).where(
        "rejected_count > 0"
    )
    assert collect_sorted_tuples(rejects_df) == [
        ("stock_levels", "insme", 1, 0, 1, "n/a")
    ]
    quarantined_row = spark.table("warehouse_audit.quarantine").first()
    assert json.loads(quarantined_row["raw_key"]) == {
        "tabname": "MARD",
        "matnr": "1",
        "werks": "P1",
    }
