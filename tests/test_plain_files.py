"""Test the per-file and per-record overhead of loading plain CSV files."""

from __future__ import annotations

from unittest.mock import patch

from stockstrata.sources import csv_folders
from stockstrata.sources.deliveries import is_extract
from stockstrata.sources.landing import LandingArea
from stockstrata.storage import paths
from stockstrata.streaming.extracts import ingest_folders
from tests.comparison import get_physical_plan, collect_sorted_tuples
from tests.landing import write_plain_files


def test_distributed_file_listing_matches_hadoop(spark, tmp_path):
    names = [
        "a.csv",
        ".a.csv.crc",
        "_b.csv",
        "1/2/3/4/c d%.csv",
        "_upload/e.csv",
        "1/2/.x/f.csv",
    ]
    write_plain_files(
        tmp_path, {f"erp/{name}": "x" * n for n, name in enumerate(names)}
    )
    root = paths.SharedPath(spark, str(tmp_path)).absolute()
    entries = collect_sorted_tuples(
        csv_folders.list_entries(spark, root, ["erp", "missing"])
    )
    assert len(entries) == 5 and entries == sorted(root.walk("erp"))


def test_mounted_files_are_streamed_without_per_file_jvm_calls(spark, tmp_path):
    write_plain_files(
        tmp_path, {f"erp/{n}/plan.csv": f"a\r\n{n}\r\n" for n in range(40)}
    )
    with patch.object(paths, "_entry", wraps=paths._entry) as entry_spy:
        report_df = ingest_folders(spark, str(tmp_path))
    assert (
        collect_sorted_tuples(report_df, "table_name", "filled_count")
        == [("plan", 1)] * 40
    )
    assert not entry_spy.called


def test_file_path_regex_is_not_evaluated_per_record(spark, tmp_path):
    write_plain_files(
        tmp_path, {"erp/A.csv/part-1.csv": "x\r\n1\r\n", "erp/7/a.csv": "x\n2\n"}
    )
    with LandingArea(spark, str(tmp_path)).deliveries().by_source() as deliveries:
        lines_df = deliveries.lines(is_extract("a"), "file_name")
        assert "regexp_" not in get_physical_plan(lines_df)
        assert collect_sorted_tuples(lines_df) == [("A.csv", "1"), ("a.csv", "2")]
