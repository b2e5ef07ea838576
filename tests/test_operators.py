"""Test the shared operators against plain Python references and with skewed keys."""

from __future__ import annotations

import statistics
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import accumulate
from math import ceil
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stockstrata.operators import quantiles, time_series
from stockstrata.operators.combine import drill_across, literal_rows
from stockstrata.operators.current import get_current_rows
from stockstrata.operators.keys import with_surrogate_key
from stockstrata.operators.lookup import lookup
from stockstrata.operators.running import with_running_total
from stockstrata.sources.definitions import MARA
from tests.comparison import get_physical_plan, collect_sorted_tuples
from tests.landing import material


@pytest.mark.parametrize("tasks", [1, 7])
def test_deduplication_keeps_latest_row_and_breaks_ties_by_smallest_raw_values(
    spark, tasks
):
    versions = [
        ("1", "20240101", "older", None, None, "2025-01-01"),
        (material(1), "20240101", "newer", None, None, "2025-02-01"),
        ("2", "20240101", "b", None, None, "2025-01-01"),
        ("2", None, "null goes first", None, None, "2025-01-01"),
        (" 3", "20249999", "space goes first", None, None, "2025-01-01"),
        ("3", "20240101", "a", None, None, "2025-01-01"),
        (None, None, "older", None, None, "2025-01-01"),
        (None, None, None, None, None, "2025-02-01"),
    ]
    raw_df = literal_rows(spark, versions * 2, MARA.schema).repartition(tasks)
    assert collect_sorted_tuples(
        get_current_rows(raw_df, MARA, ["matnr", "mtart"])
    ) == [
        (None, None),
        (material(1), "newer"),
        (material(2), "null goes first"),
        (material(3), "space goes first"),
    ]


def members(spark, start: int, end: int):
    return spark.range(start, end).select(
        F.nullif("id", F.lit(0)).cast("string").alias("code")
    )


def test_surrogate_keys_are_unique_and_deterministic_when_hashes_collide(spark):
    first_run, second_run = (
        collect_sorted_tuples(with_surrogate_key(df, ["code"], "key", slots=4))
        for df in (members(spark, 0, 300), members(spark, 0, 300).repartition(5))
    )
    assert first_run == second_run
    assert len({key for key, _ in first_run if key > 0}) == 300


def test_new_members_do_not_reuse_existing_surrogate_keys(spark):
    existing_df = with_surrogate_key(members(spark, 0, 100), ["code"], "key", slots=4)
    new_df = with_surrogate_key(
        members(spark, 100, 200), ["code"], "key", existing_df, slots=4
    )
    assert (
        len({key for key, _ in collect_sorted_tuples(existing_df.union(new_df))}) == 200
    )


def test_hash_slot_overflow_raises_instead_of_duplicating_keys(spark):
    with pytest.raises(PySparkException, match="too many members"):
        with_surrogate_key(members(spark, 0, 300), ["code"], "key", slots=1).collect()


def test_lookup_is_null_safe_only_when_requested(spark):
    df = literal_rows(spark, [["a"], ["b"], [None]], "code string")
    lookup_df = literal_rows(spark, [("a", 1), (None, 2)], "code string, key int")
    assert collect_sorted_tuples(lookup(df, lookup_df, ["code"])) == [
        (None, None),
        ("a", 1),
        ("b", None),
    ]
    assert collect_sorted_tuples(lookup(df, lookup_df, ["code"], null_matches=True))[
        0
    ] == (None, 2)


def test_skew_join_is_applied_between_aggregations_on_join_key(spark, sql_settings):
    sql_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("code")
    )
    df = spark.range(0, 90_000, 1, 8).select(
        skewed_key, F.xxhash64("id").alias("payload")
    )
    lookup_df = spark.range(1000).groupBy((F.col("id") % 1000).alias("code")).count()
    totals_df = (
        lookup(df, lookup_df, ["code"])
        .groupBy("code")
        .agg(F.sum("count"), F.max("payload"))
    )
    assert sum(row[1] for row in totals_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(totals_df)


def test_drill_across_keeps_null_keys_and_unmatched_rows(spark):
    sales_df = literal_rows(
        spark, [("a", 1), ("a", 2), (None, 4)], "code string, sold decimal(18,4)"
    )
    forecast_df = literal_rows(
        spark, [("a", 5), ("a", 5), ("b", 7)], "code string, planned int"
    )
    assert collect_sorted_tuples(drill_across(["code"], sales_df, forecast_df)) == [
        (None, Decimal(4), 0),
        ("a", Decimal(3), 10),
        ("b", Decimal(0), 7),
    ]


def test_running_total_spans_buckets_and_resets_per_group(spark):
    positions = sorted(Random(1).sample(range(-500, 500), 200))
    rows = [(group, position) for group in "ab" for position in positions]
    totals_df = with_running_total(
        literal_rows(spark, rows, "part_of string, place int"),
        "total",
        group=["part_of"],
        order=F.col("place"),
        value=F.col("place"),
        bucket=F.floor(F.col("place") / 37),
    )
    assert [total for *_, total in collect_sorted_tuples(totals_df)] == list(
        accumulate(positions)
    ) * 2


def test_histogram_quantiles_match_sample_quantiles(spark):
    rng = Random(2)
    samples = {
        size: sorted(rng.choices(range(12), k=size)) for size in (1, 2, 5, 100, 101)
    }
    counts = [
        (size, *count)
        for size, days in samples.items()
        for count in Counter([*days, None]).items()
    ]
    histogram_df = literal_rows(spark, counts, "size int, days int, lots bigint")
    ranked_df = quantiles.with_ranks(histogram_df, ["size"], "days", "lots")
    result_df = ranked_df.groupBy("size").agg(
        quantiles.median("days"), quantiles.percentile("days", 90)
    )
    assert collect_sorted_tuples(result_df) == [
        (size, statistics.median(days), days[ceil(size * 0.9) - 1])
        for size, days in samples.items()
    ]


def test_balances_are_forward_filled_across_gaps_and_year_end(spark):
    balances = [("a", "2024-11-01", 5), ("a", "2025-01-01", 2)]
    df = literal_rows(spark, balances, "code string, month date, balance int")
    assert collect_sorted_tuples(
        time_series.forward_fill_months(df, ["code"], "month", date(2025, 2, 28))
    ) == [
        ("a", date(2024, 11, 1), 5, False),
        ("a", date(2024, 12, 1), 5, True),
        ("a", date(2025, 1, 1), 2, False),
        ("a", date(2025, 2, 1), 2, True),
    ]
