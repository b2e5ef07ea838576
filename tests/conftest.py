"""Fixtures for the shared Spark session and the landing areas used as job input."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from stockstrata import build_session
from tests.landing import LandingBuilder
from tests.odd_rows import fill_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_landing() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_landing() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_landing(tmp_path_factory) -> str:
    return fill_with_edge_case_rows(LandingBuilder(tmp_path_factory.mktemp("odd"))).dir


@pytest.fixture(scope="session")
def empty_landing(tmp_path_factory) -> str:
    return LandingBuilder(tmp_path_factory.mktemp("empty")).dir


@pytest.fixture
def landing(tmp_path) -> LandingBuilder:
    return LandingBuilder(tmp_path / "landing")


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def sql_settings(spark):
    """Override Spark SQL settings for one test and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
