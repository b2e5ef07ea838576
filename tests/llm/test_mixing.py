"""Tests for mix targets, sampling, blocks and text against hand-computed and brute-force values."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from stockstrata.llm.corpus import read_table
from stockstrata.llm.mixing import (
    MixSettings,
    mix_report,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from stockstrata.llm.shuffling import permute_index
from tests.comparison import get_physical_plan, collect_sorted_tuples
from tests.llm import samples
from tests.llm.samples import WORD, documents

SMALL_SETTINGS = MixSettings(block_tokens=8, shard_blocks=20)


def reference_targets(source_sizes: dict) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        total_weight = sum(weights.values())
        allocations = {
            name: remaining_budget * weight / total_weight
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * source_sizes[name]
            for name in allocations
            if allocations[name] > 2 * source_sizes[name]
        }
        if not capped:
            return targets | allocations
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_meets_targets(usage: list, docs: list) -> None:
    source_sizes = Counter()
    sampled_tokens = Counter()
    for row in docs:
        source_sizes[row.source] += len(WORD.findall(row.text or ""))
    targets = reference_targets(source_sizes)
    assert len(usage) == len(docs)
    for row in usage:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
    assert all(
        abs(sampled_tokens[name] - target) <= 0.5 for name, target in targets.items()
    )


@pytest.fixture(scope="module")
def numbered(spark):
    """Return three sources of 1,890 words each, with words formatted as ``doc_id:position``."""
    doc_sizes = [
        (doc_id, 1 + doc_id // 3 % 60 + (doc_id < 3) * 60) for doc_id in range(180)
    ]
    rows = [
        (doc_id, " ".join(f"{doc_id}:{i}" for i in range(size)), "abc"[doc_id % 3])
        for doc_id, size in doc_sizes
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def mix(numbered):
    return plan_mix(numbered, round_robin_weights(), SMALL_SETTINGS)


def test_permutes_ranges_of_any_length(spark):
    indices = spark.range(1, 40).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    rows = indices.withColumn(
        "image", permute_index(F.col("col"), F.col("id"), F.lit(7))
    ).collect()
    assert sorted((n, permuted) for n, _, permuted in rows) == sorted(
        (n, index) for n, index, _ in rows
    )
    assert sum(index == permuted for _, index, permuted in rows) < 80


def test_redistributes_capped_source_excess_by_weight(mix):
    source_totals = mix.usage().groupBy("source", "target").sum("taken")
    assert collect_sorted_tuples(source_totals) == [
        ("a", 3780.0, 3780),
        ("b", 3150.0, 3150),
        ("c", 1575.0, 1575),
    ]


def test_blocks_are_complete_and_contain_sampled_tokens(mix):
    blocks = mix.blocks().collect()
    shard_sizes = Counter(block.shard for block in blocks)
    assert {(b.shard, b.slot) for b in blocks} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }
    assert Counter(len(block.tokens) for block in blocks) == {8: 1061, 2: 3, 4: 1, 7: 1}

    word_counts = Counter(word for block in blocks for word in block.tokens)
    repeats_by_source = Counter(
        ("abc"[int(word.split(":")[0]) % 3], n) for word, n in word_counts.items()
    )
    assert repeats_by_source == {
        ("a", 2): 1890,
        ("b", 2): 1260,
        ("b", 1): 630,
        ("c", 1): 1575,
    }
    assert word_counts == Counter(
        word for row in mix.documents().collect() for word in row.text.split()
    )


def test_shard_composition_matches_multinomial_mean_and_variance(mix):
    spans_by_shard = mix.spans.where("source = 'a' AND shard < 45").groupBy("shard")
    block_counts = [
        n for _, n in spans_by_shard.agg(F.count_distinct("slot")).collect()
    ]
    probability = 3780 / 8505
    assert sum(block_counts) / 45 == pytest.approx(20 * probability, rel=0.15)
    assert pvariance(block_counts) == pytest.approx(
        20 * probability * (1 - probability), rel=0.6
    )


def test_mix_is_independent_of_partitioning(mix, numbered, sql_settings):
    expected = collect_sorted_tuples(mix.spans)
    sql_settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted_tuples(
            plan_mix(
                numbered.repartition(5), round_robin_weights(), SMALL_SETTINGS
            ).spans
        )
        == expected
    )


def test_span_joins_use_sort_merge_instead_of_broadcast(mix):
    assert get_physical_plan(mix.spans).count(") SortMergeJoin") >= 2


def test_sources_without_weight_are_not_sampled(spark):
    docs = documents(
        spark, [(1, "a b c", "web"), (2, "d e", None), (3, "f g h i", "spam")]
    )
    usage = plan_mix(docs, weights_by_name({"web": 1.0, None: 3.0})).usage()
    assert collect_sorted_tuples(usage, "doc_id", "target", "taken") == [
        (1, 6.0, 6),
        (2, 4.0, 4),
        (3, 0.0, 0),
    ]


def test_many_sources_are_indexed_and_meet_targets_across_partitions(
    spark, sql_settings
):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = [None, *(f"{'aZé😀ｚ'[i % 5]}{i}" for i in range(17_000))]
    docs = documents(
        spark, [(i, "w " * (i * i % 37), name) for i, name in enumerate(names)]
    )
    mix = plan_mix(docs, round_robin_weights(), SMALL_SETTINGS)
    assert_meets_targets(mix.usage().collect(), docs.collect())
    sources = mix.sources.orderBy("stream").collect()
    assert [row.source for row in sources] == [*sorted(names[1:]), None]
    draw_offsets = accumulate((row.n_draws for row in sources[:-1]), initial=0)
    assert [row.first_ticket for row in sources] == list(draw_offsets)


def test_mix_handles_edge_case_rows(spark):
    docs = samples.with_clashing_columns(
        documents(spark, [*samples.make_edge_case_rows(), (9, "", "void")])
    )
    mix = plan_mix(docs, round_robin_weights())
    usage = mix.usage().collect()
    mixed = mix.documents().collect()
    assert_meets_targets(usage, docs.collect())
    samples.assert_clashing_columns_preserved(mixed)
    assert sum(len(WORD.findall(row.text)) for row in mixed) == sum(
        row.taken for row in usage
    )
    assert all(row.n_chars == len(row.text) for row in mixed)


def test_empty_input_returns_no_rows(spark):
    mix = plan_mix(documents(spark, []), round_robin_weights())
    assert mix.usage().collect() == mix.documents().collect() == []


def test_report_meets_targets_without_python_udfs_or_rdds(spark, small_landing):
    report = mix_report(spark, small_landing)
    assert_meets_targets(
        report.collect(), read_table(spark, small_landing, "documents").collect()
    )
    assert not any(
        keyword in get_physical_plan(report) for keyword in ("Python", "Arrow", "RDD")
    )
