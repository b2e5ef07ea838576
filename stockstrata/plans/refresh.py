"""The full refresh: one restartable run from the landing area through bronze, silver and gold."""

from __future__ import annotations

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockstrata.bronze.ingest import store_bronze
from stockstrata.kpi.accuracy import customer_scorecard
from stockstrata.lake import Lake
from stockstrata.layout.upkeep import optimize
from stockstrata.plans.layers import store_gold, store_report_tables, store_silver
from stockstrata.quality.validation import validate
from stockstrata.settings import REPORTING_DATE
from stockstrata.storage.paths import SharedPath

logger = logging.getLogger(__name__)

# Each stage reads the output of earlier stages and is safe to rerun from the start.
STAGES = {
    "bronze": store_bronze,
    "silver": store_silver,
    "report_tables": store_report_tables,
    "gold": store_gold,
    "validation": validate,
    "upkeep": optimize,
}


def full_refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Rebuild, validate and optimize the whole warehouse, and return the customer scorecard.

    An interrupted run resumes at its first incomplete stage, provided that the input and run date
    are unchanged. Any other run starts over and replaces every table.
    """
    lake = Lake(spark, landing_dir, warehouse_dir, run_date)
    journal_dir = _open_journal(lake)
    for name, stage in STAGES.items():
        if (journal_dir / name).exists():
            logger.info("stage %s was finished before the stop", name)
            continue
        logger.info("running stage %s", name)
        with lake.building():
            stage(lake)
        (journal_dir / name).create_text("finished")
    return customer_scorecard(spark, landing_dir, str(lake.warehouse.path))


def _open_journal(lake: Lake) -> SharedPath:
    """Return the directory of stage completion markers, reusing the last run's when resuming."""
    landing = lake.landing
    request = json.dumps([str(landing.path), landing.fingerprint(), str(lake.run_date)])
    runs_dir = lake.warehouse.path / "_runs"
    run_ids = runs_dir.names()
    if run_ids:
        last_run = runs_dir / run_ids[-1]
        was_interrupted = (last_run / "request").exists() and not set(STAGES) <= set(
            last_run.names()
        )
        if was_interrupted and (last_run / "request").read_text() == request:
            return last_run
    journal_dir = runs_dir / f"{int(run_ids[-1]) + 1 if run_ids else 1:06d}"
    (journal_dir / "request").create_text(request)
    return journal_dir
