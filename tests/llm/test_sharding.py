"""Tests for shard balancing, slot assignment and edge-cut minimization."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from stockstrata.llm.corpus import read_table
from stockstrata.llm.sharding import (
    Move,
    assign_shards,
    grant_moves,
    build_group_links,
    shard_report,
    write_shards,
)
from tests.llm import samples
from tests.llm.samples import documents

EDGE_SCHEMA = "a long, b long, weight double"
SHARD_IDS = st.integers(0, 3)


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def shards_by_text(rows: list) -> dict[str, set[int]]:
    shards = defaultdict(set)
    for row in rows:
        shards[row.text].add(row.shard)
    return shards


@given(
    st.dictionaries(
        st.builds(Move, st.integers(-1, 1), SHARD_IDS, SHARD_IDS), st.integers(1, 9)
    ),
    st.lists(st.integers(95, 100), min_size=4, max_size=4),
)
def test_quotas_respect_shard_capacity(requested, loads):
    requested = {move: n for move, n in requested.items() if move.shard != move.target}
    quotas, updated_loads = grant_moves(requested, loads, [100] * 4)
    for move, n in quotas.items():
        assert 0 < n <= requested[move]
        loads[move.shard] -= n
        loads[move.target] += n
    assert updated_loads == loads and max(updated_loads) <= 100


def test_full_shards_swap_and_spare_capacity_goes_to_highest_gain():
    requested = {Move(0, 0, 1): 5, Move(0, 1, 0): 3, Move(2, 0, 2): 2, Move(1, 1, 2): 2}
    quotas, loads = grant_moves(requested, [10, 10, 7], [10, 10, 10])
    assert quotas == {
        Move(0, 0, 1): 4,
        Move(0, 1, 0): 3,
        Move(2, 0, 2): 2,
        Move(1, 1, 2): 1,
    }
    assert loads == [7, 10, 10]


def test_refinement_reduces_edge_cut_when_all_documents_are_linked(spark):
    rng = random.Random(0)
    edges = [
        (n, rng.randrange(n % 2, 120, 2), 1.0) for n in range(120) for _ in range(6)
    ]
    docs = spark.range(120).toDF("doc_id")
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
    rows = assign_shards(docs, edges_df, n_shards=2, max_rounds=6).collect()
    assert_balanced_and_contiguous(rows, 2)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b, _ in edges) < len(edges) / 4


def test_oversized_group_does_not_prevent_colocating_small_groups(spark):
    docs = documents(
        spark, [(n, str(max(n // 3, 32) if n < 180 else n)) for n in range(301)]
    )
    rows = assign_shards(docs, build_group_links(docs, "text"), n_shards=5).collect()
    assert_balanced_and_contiguous(rows, 5)
    assert [
        text for text, shards in shards_by_text(rows).items() if len(shards) > 1
    ] == ["32"]


def test_edge_case_assignments_are_independent_of_partitioning(
    spark, sql_settings, tmp_path
):
    docs = samples.with_clashing_columns(
        documents(spark, samples.make_edge_case_rows())
    )
    edges = [
        (1, 2**62, 1.0),
        (1, 1, 1.0),
        (6, 7, 1.0),
        (None, 2, 1.0),
        (3, 404, 1.0),
        (4, 5, None),
    ]
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
    sharded_df = assign_shards(docs.withColumn("slot", docs.lang), edges_df, n_shards=3)
    rows = sharded_df.collect()
    assert len(rows) == len(samples.make_edge_case_rows())
    assert_balanced_and_contiguous(rows, 3)
    samples.assert_clashing_columns_preserved(rows)
    assert len(shards_by_text(rows)[samples.generate_prose(1)]) == 1

    sql_settings({"spark.sql.shuffle.partitions": "2"})
    rerun_df = assign_shards(
        docs.withColumn("slot", docs.lang).repartition(4), edges_df, n_shards=3
    )
    write_shards(rerun_df, str(tmp_path / "shards"))
    stored = pq.read_table(
        tmp_path / "shards", columns=["shard", "slot", "doc_id", "text"]
    )
    expected = sorted((row.shard, row.slot, row.doc_id, row.text) for row in rows)
    assert [tuple(row.values()) for row in stored.to_pylist()] == expected


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert assign_shards(docs, build_group_links(docs, "text")).collect() == []


def test_report_colocates_duplicates(spark, sample_landing):
    docs = read_table(spark, sample_landing, "documents")
    rows = shard_report(spark, sample_landing).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert_balanced_and_contiguous(rows, 16)
    assert all(len(shards) == 1 for shards in shards_by_text(rows).values())
    for row in rows:
        content = row.text.encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
