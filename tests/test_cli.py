"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from stockstrata.cli import build_parser, find_jobs, main
from tests.comparison import collect_sorted_tuples


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert "plans.full_refresh" in find_jobs()
    assert all(name in help_text for name in find_jobs())


def test_job_accepts_date_option_and_prints_result(
    spark, landing, warehouse_dir, capsys
):
    landing.add("mara", {"matnr": "1"})
    options = ["--warehouse-dir", warehouse_dir, "--run-date", "2026-02-03"]
    main(["gold.dim_product", landing.dir, *options])
    assert "2026-02-03" in capsys.readouterr().out
    assert spark.table("warehouse_gold.dim_product").count() == 2


def test_job_accepts_json_options_and_writes_result(spark, landing, tmp_path):
    landing.add(
        "demand_actual", {"market": "DE", "period": "202501", "actual_revenue": "5"}
    )
    output = str(tmp_path / "result")
    options = ["--measures", '["revenue"]', "--grain", '["year"]', "--output", output]
    main(["kpi.any_grain", landing.dir, *options])
    assert collect_sorted_tuples(spark.read.parquet(output)) == [(2025, 5)]


def test_rejects_invalid_option_value():
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["gold.dim_product", "landing", "--run-date", "yesterday"]
        )
