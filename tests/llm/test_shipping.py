"""Tests that operators run on executors without this package installed."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import stockstrata

JOB = """
import sys
sys.path.insert(0, sys.argv[1])
from stockstrata import build_session
from stockstrata.llm import bpe, classifier

spark = build_session("local[1]", {"spark.sql.shuffle.partitions": "1"})
for report in (bpe.round_trip_report, classifier.quality_score_report):
    assert report(spark, sys.argv[2]).collect()
"""


def test_tasks_and_broadcasts_work_without_package_on_executors(
    small_landing, tmp_path
):
    command = [
        sys.executable,
        "-c",
        JOB,
        str(Path(stockstrata.__file__).parents[1]),
        small_landing,
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=600
    )
    assert result.returncode == 0, result.stderr.decode()[-2000:]
