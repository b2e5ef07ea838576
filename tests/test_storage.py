"""Tests for table storage: read isolation, atomic writes and file retention."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from stockstrata.operators.combine import literal_rows
from stockstrata.session import default_settings, get_shared_folder
from stockstrata.storage.catalog import to_catalog_name
from stockstrata.storage.paths import SharedPath
from stockstrata.storage.staging import staged
from stockstrata.storage.warehouse import Warehouse
from tests.comparison import collect_sorted_tuples

SCHEMA = "code string, day int, quantity int"
ROWS = [("a", 1, 10), ("b", 2, 20), ("c", None, 30)]


@pytest.fixture
def table(spark, warehouse_dir):
    table = Warehouse(spark, warehouse_dir).gold["sales"]
    table.overwrite(literal_rows(spark, ROWS, SCHEMA), "day")
    return table


def test_path_and_sql_reads_return_the_same_rows(spark, table, warehouse_dir):
    spark.sql(f"DROP TABLE {table.sql_name}")
    reopened = Warehouse(spark, warehouse_dir)
    reopened.register()
    assert collect_sorted_tuples(reopened.gold["sales"].read()) == ROWS
    assert (
        collect_sorted_tuples(
            spark.sql("SELECT code, day, quantity FROM warehouse_gold.sales")
        )
        == ROWS
    )
    assert collect_sorted_tuples(
        reopened.gold.describe().where("is_partition"), "column_name"
    ) == [("day",)]


def test_self_overwrite_replaces_schema_and_partitioning(spark, table):
    original_df = table.read()
    table.overwrite(original_df.select(F.upper("code").alias("name")))
    assert collect_sorted_tuples(spark.table(table.sql_name)) == [
        ("A",),
        ("B",),
        ("C",),
    ]
    assert collect_sorted_tuples(original_df) == ROWS


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = F.when(F.col("code") == "b", F.raise_error("broken row")).otherwise(
        0
    )
    with pytest.raises(Exception, match="broken row"):
        table.overwrite(table.read().withColumn("quantity", failing_expr), "day")
    assert collect_sorted_tuples(table.read()) == ROWS


def test_replace_partitions_preserves_catalog_entry(spark, table):
    spark.sql(f"ALTER TABLE {table.sql_name} SET TBLPROPERTIES ('team' = 'supply')")
    table.replace_partitions(
        literal_rows(spark, [("d", None, 40)], SCHEMA), "day", dropping=[1]
    )
    catalog_df = spark.table(table.sql_name)
    assert collect_sorted_tuples(catalog_df, "code", "day", "quantity") == [
        ROWS[1],
        ("d", None, 40),
    ]
    assert ("team", "supply") in collect_sorted_tuples(
        spark.sql(f"SHOW TBLPROPERTIES {table.sql_name}")
    )


def test_replace_partitions_rejects_column_type_change(spark, table):
    mismatched_df = literal_rows(
        spark, [("a", 1, "ten")], "code string, day int, quantity string"
    )
    with pytest.raises(ValueError, match="would change its type"):
        table.replace_partitions(mismatched_df, "day")
    assert collect_sorted_tuples(table.read()) == ROWS


def test_managed_table_of_the_same_name_is_never_dropped(spark, tmp_path):
    spark.sql("CREATE DATABASE theirs_gold")
    spark.range(3).write.saveAsTable("theirs_gold.sales")
    with pytest.raises(ValueError, match="managed table"):
        Warehouse(spark, str(tmp_path / "theirs")).gold["sales"].overwrite(
            spark.range(1)
        )
    assert spark.table("theirs_gold.sales").count() == 3


def test_expire_respects_retention_and_deletes_only_its_own_files(
    spark, table, warehouse_dir
):
    superseded_path = table.path / table.release().folders[2]
    table.replace_partitions(literal_rows(spark, ROWS[1:2], SCHEMA), "day")
    reopened_table = Warehouse(spark, warehouse_dir).gold["sales"]

    assert table.expire(timedelta(hours=1)) == {}
    assert reopened_table.expire(timedelta(0)) == {str(superseded_path): False}
    assert superseded_path.exists()
    assert table.expire(timedelta(0)) == {str(superseded_path): True}
    assert not superseded_path.exists()
    assert collect_sorted_tuples(table.read()) == ROWS


def test_expire_deletes_orphan_files_from_interrupted_write(spark, table):
    orphan_path = table.path / table.stage(spark.range(3)).folders[None]
    assert table.expire(timedelta(hours=1)) == {}
    assert table.expire(timedelta(0)) == {str(orphan_path): True}
    assert collect_sorted_tuples(table.read()) == ROWS


def test_staged_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        file = SharedPath(spark, staged_df.inputFiles()[0])
        assert Path(get_shared_folder(spark)).name in str(file) and file.exists()
    assert not file.exists()


def test_cluster_requires_configured_shared_folder():
    cluster_spark = Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": "hdfs:///shared"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    assert get_shared_folder(cluster_spark) == "hdfs:///shared"
    cluster_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)


def test_default_settings_respect_user_config_and_revert_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    user_set_key = "spark.sql.shuffle.partitions"
    with default_settings(spark, {unset_key: "5", user_set_key: "5"}):
        assert (spark.conf.get(unset_key), spark.conf.get(user_set_key)) == ("5", "8")
    assert spark.conf.get(unset_key, None) is None


def test_file_names_map_to_unique_valid_table_names():
    names = [
        to_catalog_name(name) for name in ("a_b", "a b", "a-b", "../a_b", "", "_hidden")
    ]
    assert len(set(names)) == len(names)
    assert all(name.replace("_", "").isalnum() and name[0] != "_" for name in names)
