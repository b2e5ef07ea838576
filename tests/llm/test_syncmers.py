"""Tests for syncmer anchor selection and matching against a naive per-k-mer reference."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from stockstrata.llm.syncmers import anchors, compare_fingerprints, fingerprint
from stockstrata.llm.windows import window_hashes
from tests.llm import samples
from tests.llm.samples import documents, generate_prose


def reference_anchors(text: str, k: int = 24, s: int = 5) -> list[tuple[int, bytes]]:
    data, syncmers = text.encode(), []
    for start in range(len(data) - k + 1):
        smer_hashes = window_hashes(
            np.frombuffer(data[start : start + k], np.uint8), s
        ).tolist()
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            syncmers.append((start, data[start : start + k]))
    return syncmers


def compare_pairs(spark, pairs: list[tuple]) -> list:
    df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    return [
        row[0]
        for row in df.select(
            compare_fingerprints(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]


@pytest.mark.parametrize(("k", "s"), [(24, 5), (9, 2), (40, 12)])
def test_anchors_are_closed_syncmers(spark, k, s):
    docs = documents(
        spark, [(n, generate_prose(n, 30)) for n in range(12)] + [(12, "a" * 70)]
    )
    for text, actual in docs.select(
        "text", anchors(fingerprint("text", k, s))
    ).collect():
        expected = reference_anchors(text, k, s)
        assert [anchor.position for anchor in actual] == [
            start for start, _ in expected
        ]
        assert len({anchor.hash for anchor in actual}) == len(
            {kmer for _, kmer in expected}
        )


def test_finds_short_passage_regardless_of_context(spark):
    passages = [
        generate_prose(n).encode("ascii", "ignore").decode()[:42] for n in range(40)
    ]
    pairs = [
        ("1" * n + passage + "2", "3" * 7 + passage)
        for n, passage in enumerate(passages)
    ]
    for n, result in enumerate(compare_pairs(spark, pairs)):
        [(left_start, right_start, length)] = result.passages
        assert left_start - n == right_start - 7 >= 0 and left_start + length <= n + 42


def test_similarity_is_dice_coefficient_of_anchors(spark):
    a = generate_prose(1)
    b = generate_prose(2)
    c = generate_prose(3)
    pairs = [(a + b, a + c), (a + b, b + a), (a + a, a), (a, b)]
    for (left, right), result in zip(pairs, compare_pairs(spark, pairs)):
        left_kmers, right_kmers = (
            Counter(kmer for _, kmer in reference_anchors(text))
            for text in (left, right)
        )
        assert (
            result.likeness
            == 2
            * (left_kmers & right_kmers).total()
            / (left_kmers + right_kmers).total()
        )
        for left_start, right_start, length in result.passages:
            assert (
                left.encode()[left_start:][:length]
                == right.encode()[right_start:][:length]
            )


def test_short_and_empty_texts_match_only_exact_duplicates(spark):
    pairs = [
        (None, ""),
        ("short", "short"),
        ("short", "shirt"),
        ("", "short"),
        (generate_prose(1), None),
    ]
    results = compare_pairs(spark, pairs)
    assert [tuple(result) for result in results] == [
        (1, []),
        (1, []),
        (0, []),
        (0, []),
        (0, []),
    ]


def test_fingerprints_cover_full_text_of_edge_case_rows(spark):
    docs = samples.with_clashing_columns(
        documents(spark, samples.make_edge_case_rows())
    )
    fingerprints_df = docs.withColumn("print", fingerprint("text"))
    rows = fingerprints_df.withColumn(
        "own", compare_fingerprints("print", "print")
    ).collect()
    samples.assert_clashing_columns_preserved(rows)
    texts = {row.text or "" for row in rows}
    assert len({(row.text or "", row.print) for row in rows}) == len(texts)
    assert len({row.print for row in rows}) == len(texts)
    [(_, _, length)] = next(row.own.passages for row in rows if row.doc_id == 5)
    assert length >= len(generate_prose(5, 60_000).encode()) - 2 * 19


def test_handles_empty_input_and_rejects_invalid_sizes(spark):
    assert compare_pairs(spark, []) == []
    with pytest.raises(ValueError, match="positive"):
        fingerprint("text", k=5, s=5)
