"""Tests for SimHash, covering masks and near-duplicate grouping against a brute-force reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from stockstrata.llm.components import connected_components
from stockstrata.llm.corpus import read_table
from stockstrata.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    near_duplicate_report,
    find_near_duplicate_links,
    simhash,
)
from tests.llm import samples
from tests.llm.samples import WORD, documents, generate_prose


def reference_simhash(text: str | None, n: int = 3) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + n]
        for start in range(max(len(words) - n + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: dict[int, int], distance: int = 2) -> set[frozenset]:
    groups = {node: frozenset([node]) for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= distance and b not in groups[a]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return set(groups.values())


def collect_groups(components) -> set[frozenset]:
    members = {}
    for node, component in components.collect():
        members.setdefault(component, set()).add(node)
    assert all(component in nodes for component, nodes in members.items())
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_at_least_one_mask_excludes_all_differing_bits(distance):
    masks = build_covering_masks(distance)
    refined_masks = [
        refined for mask in masks for refined in build_covering_masks(distance, mask)
    ]
    for bits in combinations(range(64), distance):
        diff_bits = sum(1 << bit for bit in bits)
        assert any(not diff_bits & mask for mask in masks)
        assert any(not diff_bits & mask for mask in refined_masks)


def test_split_buckets_have_at_most_twelve_free_bits():
    assert (
        min(
            f.bit_count()
            for mask in build_covering_masks(2)
            for f in build_covering_masks(2, mask)
        )
        == 52
    )


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_fingerprints_match_reference(spark, shingle_words):
    texts = [text for _, text, _ in samples.make_edge_case_rows()]
    texts += [
        "One",
        "one\x0bTWO",
        "É é\x1c\x85 x",
        "a b c a b c",
        "x" * 300_000 + " y z w",
    ]
    docs = documents(spark, list(enumerate(texts)))
    for text, fingerprint in docs.select(
        "text", simhash("text", shingle_words)
    ).collect():
        assert fingerprint % 2**64 == reference_simhash(text, shingle_words)


@pytest.mark.parametrize(("distance", "crowded"), [(2, 256), (2, 3), (3, 20)])
def test_links_yield_same_components_as_all_pairs_comparison(spark, distance, crowded):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, -1, rng.getrandbits(62)):
        for _ in range(250):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(1, 64, 2), rng.randint(0, 6))
            )
            fingerprints.add(((centre ^ flip_mask) + 2**63) % 2**64 - 2**63)
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    expected = reference_groups({value: value for value in fingerprints}, distance)
    actual = collect_groups(
        connected_components(find_near_duplicate_links(df, distance, crowded))
    )
    assert actual == {group for group in expected if len(group) > 1}


def test_connected_components_handles_chains_stars_self_loops_and_nulls(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [(5, 4), (2000, 2000), (None, 7), (2001, None)]
    actual = collect_groups(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    assert actual == {frozenset(range(301)), frozenset(range(1000, 1200))}


def test_groups_all_edge_case_rows(spark):
    docs = samples.with_clashing_columns(
        documents(spark, samples.make_edge_case_rows())
    )
    actual = [
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    ]
    representatives = [(n, n) for n in (1, 2, 5, 6, 6, 7, 7, None, -8)]
    duplicates = [(3, 2), (4, 2), (None, 2), (2**62, 1)]
    assert sorted(actual, key=str) == sorted(representatives + duplicates, key=str)


def test_deduplication_keeps_one_row_per_group(spark):
    near_duplicate = (
        generate_prose(5, 60_000).replace(" ka ", " KA ").replace(" lo ", " la ", 1)
    )
    docs = documents(
        spark, [*samples.make_edge_case_rows(), (9, near_duplicate, "web")]
    )
    deduped = drop_near_duplicates(samples.with_clashing_columns(docs)).collect()
    samples.assert_clashing_columns_preserved(deduped)
    assert sorted((row.doc_id for row in deduped), key=str) == [
        -8,
        1,
        2,
        5,
        6,
        7,
        7,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_landing):
    rows = (
        read_table(spark, sample_landing, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = reference_groups(fingerprints)
    expected = {
        (n, f"{fingerprints[n]:016x}", min(group)) for group in groups for n in group
    }
    assert (
        set(map(tuple, near_duplicate_report(spark, sample_landing).collect()))
        == expected
    )
