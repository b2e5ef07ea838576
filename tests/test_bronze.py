"""Tests for bronze file ingestion and auditing. The malformed files are synthetic."""

from __future__ import annotations

import pytest

from stockstrata.bronze.audit import file_audit
from stockstrata.bronze.mapping import apply_mapping
from stockstrata.sources.deliveries import is_extract
from stockstrata.sources.landing import LandingArea
from stockstrata.storage.warehouse import Warehouse
from tests.comparison import collect_sorted_tuples
from tests.landing import write_plain_files

FILES = {
    "erp/Plan [1] 100%+.csv": '\ufeff"Sold To",Qty\r\n" 007 ",1\r\n\r\n"a ""b"", c",\r\n',
    "ibp/plan [1] 100%+.csv": "\nqty,Note\n2\n3,x,surplus\n",
    "erp/clash.csv": "A b,a_b\n1,2\n",
    "erp/_b [1].csv": ' \t\nx,y\n"open,1\nx,y\n',
    "erp/void.csv": "",
    "erp/notes.txt": "a\n1\n",
    "mapping/sheet.csv": (
        "source_table,source_column,business_name,include_in_gold\n"
        "plan [1] 100%+,QTY,quantity,1\n"
        "plan [1] 100%+,Note,remark,0\n"
    ),
}
SOURCE = "plan [1] 100%+"


@pytest.fixture(params=["packed", "plain"])
def delivered(request, landing, tmp_path) -> str:
    if request.param == "plain":
        return write_plain_files(tmp_path / "plain files", FILES)
    for path, text in FILES.items():
        folder, name = path.split("/")
        landing.deliver(name, text, folder)
    return landing.dir


def test_mapped_table_has_only_included_columns(spark, delivered, warehouse_dir):
    apply_mapping(spark, delivered, warehouse_dir)
    mapped_df = Warehouse(spark, warehouse_dir).mapped[SOURCE].read()
    assert mapped_df.columns == ["quantity"]
    assert collect_sorted_tuples(mapped_df) == [(None,), ("1",), ("2",), ("3",)]


def test_audit_stores_malformed_records_and_column_collisions(
    spark, landing, warehouse_dir
):
    original_id = landing.deliver(
        "a.csv", 'x,y\n1\n"1,2",3\n1,2,3\n', arrived="2025-01-01"
    )
    duplicate_id = landing.deliver(
        "a.csv", 'x,y\n1\n"1,2",3\n1,2,3\n', arrived="2025-02-01"
    )
    bad_header_id = landing.deliver("b.csv", "A b,fine,a_b,#\n")
    assert collect_sorted_tuples(file_audit(spark, landing.dir, warehouse_dir)) == [
        (original_id, "a.csv", "loadable", 2, 3, 1, 1, None),
        (duplicate_id, "a.csv", "loadable", 2, 3, 1, 1, original_id),
        (bad_header_id, "b.csv", "bad_header", None, None, None, None, None),
    ]
    audit = Warehouse(spark, warehouse_dir).audit
    assert collect_sorted_tuples(
        audit["malformed_records"].read(), "file_id", "line"
    ) == [
        (file_id, line)
        for file_id in (original_id, duplicate_id)
        for line in ("1", "1,2,3")
    ]
    assert collect_sorted_tuples(
        audit["header_faults"].read(), "position", "header_field", "fault"
    ) == [
        (1, "A b", "collision"),
        (3, "a_b", "collision"),
        (4, "#", "empty_name"),
    ]


def test_audit_is_identical_for_packed_and_plain_files(spark, delivered):
    assert collect_sorted_tuples(file_audit(spark, delivered).drop("file_id")) == [
        ("Plan [1] 100%+.csv", "loadable", 2, 2, 0, 0, None),
        ("_b [1].csv", "loadable", 2, 2, 1, 0, None),
        ("clash.csv", "bad_header", None, None, None, None, None),
        ("notes.txt", "not_csv", None, None, None, None, None),
        ("plan [1] 100%+.csv", "loadable", 2, 2, 1, 1, None),
        ("sheet.csv", "loadable", 4, 2, 0, 0, None),
        ("void.csv", "empty", None, None, None, None, None),
    ]


def test_reading_one_source_does_not_open_other_files(spark, tmp_path):
    write_plain_files(tmp_path, {"erp/a.csv": "x\n1\n", "erp/b.csv": "x\n2\n"})
    deliveries = LandingArea(spark, str(tmp_path)).deliveries()
    (tmp_path / "erp/b.csv").unlink()
    assert collect_sorted_tuples(
        deliveries.records(is_extract("a"), {"x": "x"}), "x"
    ) == [("1",)]
