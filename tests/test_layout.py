"""Test that compaction and clustering change the file layout without changing the data."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockstrata.layout.clustering import (
    PURCHASE_ORDER_KEYS,
    cluster_table,
    cluster_purchase_orders,
    measure_file_skipping,
)
from stockstrata.layout.compaction import compact, compact_warehouse
from stockstrata.layout.files import (
    RowCountMismatchError,
    get_partition_stats,
    rewrite_partitions,
)
from stockstrata.operators.keys import KEY_BITS
from stockstrata.storage.warehouse import Warehouse
from tests.comparison import collect_sorted_tuples
from tests.stops import FAILURE_POINTS, stopped

KEYS = ["product_key", "customer_key"]


@pytest.fixture
def table(spark, warehouse_dir):
    """A table with three date partitions: large (six files), null (six) and small (one).

    A third of all rows are duplicates of a single row.
    """
    row_id = F.col("id")
    skewed_id = F.when(row_id % 3 == 0, 0).otherwise(row_id)
    df = spark.range(0, 12_000, 1, 6).select(
        F.when(row_id == 1, 2).when(row_id % 500 != 2, 1).alias("date_key"),
        *(
            F.pmod(F.xxhash64(skewed_id, F.lit(key)), F.lit(2**KEY_BITS)).alias(key)
            for key in KEYS
        ),
    )
    table = Warehouse(spark, warehouse_dir).gold["sales"]
    table.publish(table.stage(df, "date_key"))
    return table


def read_input_files(df) -> list:
    return [
        pq.ParquetFile(path.removeprefix("file://")).read() for path in df.inputFiles()
    ]


def test_compaction_rewrites_only_partitions_with_too_many_files(table):
    original_rows = collect_sorted_tuples(table.read())
    small_partition_files = table.read([2]).inputFiles()
    assert collect_sorted_tuples(compact(table)) == [(None, 6, 1), (1, 6, 1), (2, 1, 1)]
    assert collect_sorted_tuples(table.read()) == original_rows
    assert table.read([2]).inputFiles() == small_partition_files


def test_warehouse_compaction_skips_unpartitioned_tables(spark, table, warehouse_dir):
    Warehouse(spark, warehouse_dir).silver["plain"].overwrite(spark.range(9))
    report_df = compact_warehouse(spark, "no landing area is read", warehouse_dir)
    assert (
        collect_sorted_tuples(report_df, "table_name", "files_after")
        == [("warehouse_gold.sales", 1)] * 3
    )


def test_compaction_splits_large_partition_evenly(table):
    compact(table, target_bytes=get_partition_stats(table)[1].size // 3 + 1)
    row_counts = [file.num_rows for file in read_input_files(table.read([1]))]
    assert len(row_counts) == 3 and max(row_counts) < 1.2 * min(row_counts)


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(table, moment):
    original_rows = collect_sorted_tuples(table.read())
    with stopped(moment, table.name):
        compact(table)
    assert collect_sorted_tuples(table.read()) == original_rows


def test_rewrite_with_row_count_mismatch_is_not_published(table):
    with pytest.raises(RowCountMismatchError):
        rewrite_partitions(table, table.read([1]).distinct(), [1])
    assert table.read().count() == 12_000


def test_clustering_enables_file_skipping_on_both_keys_and_splits_hot_key(table):
    original_rows = collect_sorted_tuples(table.read())
    cluster_table(table, KEYS, target_bytes=get_partition_stats(table)[1].size // 24)
    assert collect_sorted_tuples(table.read()) == original_rows
    assert (
        max(file.num_rows for file in read_input_files(table.read()))
        < len(original_rows) / 10
    )
    skip_ratios = collect_sorted_tuples(
        measure_file_skipping(table.read([1]), KEYS), "skipped_share"
    )
    assert min(skip_ratios) > (0.6,)


def test_skipping_report_matches_file_min_max_ranges(
    spark, small_landing, warehouse_dir
):
    report_df = cluster_purchase_orders(spark, small_landing, warehouse_dir, files=64)
    assert set(
        collect_sorted_tuples(report_df.where("layout = 'clustered'"), "file_count")
    ) == {(64,)}
    actual = collect_sorted_tuples(
        report_df.where("layout = 'clustered'"), "key_column", "mean_files_skipped"
    )
    files = read_input_files(
        Warehouse(spark, warehouse_dir).gold["fact_purchase_order_clustered"].read()
    )

    def compute_mean_files_skipped(key: str) -> float:
        values_by_file = [set(file[key].drop_null().to_pylist()) for file in files]
        all_values = set().union(*values_by_file)
        skip_flags = (
            not (values and min(values) <= value <= max(values))
            for value in all_values
            for values in values_by_file
        )
        return sum(skip_flags) / len(all_values)

    assert dict(actual) == pytest.approx(
        {key: compute_mean_files_skipped(key) for key in PURCHASE_ORDER_KEYS}
    )
