"""Tests that partition counts scale with input size and jobs avoid unnecessary shuffles."""

from __future__ import annotations

import re

import pytest

from stockstrata.cli import find_jobs
from stockstrata.operators import sizing
from tests.comparison import get_physical_plan

JOBS = {name.rpartition(".")[2]: job for name, job in find_jobs().items()}


@pytest.fixture
def shuffles(spark, small_landing, monkeypatch):
    """Return a helper that flags whether each of a job's shuffles on a column scales with input size."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 16)

    def get_shuffle_scaling_flags(job_name: str, column: str) -> list[bool]:
        plan = get_physical_plan(JOBS[job_name](spark, small_landing))
        exchanges = re.findall(
            r"^Arguments: hashpartitioning\((.*), (\d+)\), [A-Z]", plan, re.M
        )
        return [
            int(num_partitions) > 200
            for keys, num_partitions in exchanges
            if f"{column}#" in keys
        ]

    return get_shuffle_scaling_flags


def test_silver_grain_partitions_scale_with_input(shuffles):
    assert shuffles("silver_grain", "snapshot_period") == []
    assert sum(shuffles("silver_grain", "market")) == 3


def test_forecasts_join_sales_without_extra_shuffle(shuffles):
    assert shuffles("accuracy_by_lag", "target_date") == []
    assert sorted(shuffles("accuracy_by_lag", "market")) == [False, True, True]


def test_stock_forward_fill_and_aggregation_partitions_scale_with_input(shuffles):
    assert shuffles("inventory_turnover", "plant_code") == [True] * 3


def test_forecast_stability_shuffles_snapshots_once(shuffles):
    assert shuffles("forecast_stability", "market") == [True]


def test_source_grain_partitions_scale_with_input(shuffles):
    assert shuffles("source_grain", "market") == [True] * 3


def test_duplicates_are_found_with_one_shuffle(shuffles):
    assert shuffles("snapshot_duplicates", "market") == [True]
