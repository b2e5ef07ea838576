"""Tests for per-section token counts against a reference using the tokenizers library's offsets."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from stockstrata.llm.corpus import read_table
from stockstrata.llm.token_counts import (
    LINE_PATTERN,
    ATTRIBUTION_RULES,
    SENTENCE_PATTERN,
    count_section_tokens,
    concat_fields_with_spans,
    find_section_spans,
    sentence_token_report,
)
from tests.llm import samples
from tests.llm.samples import documents, generate_prose

SCHEMA = "text string, sections array<struct<start: int, end: int>>"
COUNT_COLUMNS = ("n_tokens", "n_crossing", "n_outside", "section_tokens")


def reference_token_counts(
    reference_tokenizer, text: str, sections: list[tuple], rule: str = "largest"
) -> tuple:
    offsets = reference_tokenizer.encode(text, add_special_tokens=False).offsets
    counts, n_crossing = [0] * len(sections), 0
    for start, end in offsets:
        overlaps = [
            (a, min(b, end) - max(a, start), n) for n, (a, b) in enumerate(sections)
        ]
        if matches := sorted(overlap for overlap in overlaps if overlap[1] > 0):
            largest = max(matches, key=lambda overlap: overlap[1])
            counts[
                {"first": matches[0], "last": matches[-1], "largest": largest}[rule][2]
            ] += 1
            n_crossing += largest[1] < end - start
    return len(offsets), n_crossing, len(offsets) - sum(counts), counts


def collect_token_counts(
    spark, tokenizer, rows: list[tuple], rule: str = "largest"
) -> list[tuple]:
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    result = count_section_tokens(docs, F.col("sections"), tokenizer, rule)
    return list(map(tuple, result.select(*COUNT_COLUMNS).collect()))


@pytest.mark.parametrize(
    ("rule", "expected"),
    [("first", [2, 0, 0]), ("largest", [1, 1, 0]), ("last", [1, 0, 1])],
)
def test_attribution_rule_assigns_boundary_crossing_token(
    spark, tokenizer, rule, expected
):
    rows = [("hello world", [(0, 6), (6, 10), (10, 11)])]
    assert collect_token_counts(spark, tokenizer, rows, rule) == [(2, 1, 0, expected)]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_unordered_sections_with_gaps_match_brute_force(
    spark, tokenizer, standard, rule
):
    rng, rows = random.Random(0), []
    for n in range(40):
        text = (
            generate_prose(n, 12).replace("ka", "世😀").replace("ost", "<|endoftext|>")
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=n + 2))
        rows.append(
            (text, rng.sample(list(zip(boundaries, boundaries[1:])), n * 3 // 4))
        )
    expected = [
        reference_token_counts(standard, text, sections, rule)
        for text, sections in rows
    ]
    assert collect_token_counts(spark, tokenizer, rows, rule) == expected


def test_handles_null_invalid_and_overlapping_sections(spark, tokenizer):
    rows = [
        (None, [(0, 5)]),
        ("one two", None),
        ("one two", [None, (None, 3), (0, None), (5, 2), (40, 50), (-4, 99)]),
        ("one two six", [(0, 11), (3, 7)]),
    ]
    assert collect_token_counts(spark, tokenizer, rows) == [
        (0, 0, 0, [0]),
        (2, 0, 2, []),
        (2, 0, 0, [0, 0, 0, 0, 0, 2]),
        (3, 0, 1, [1, 1]),
    ]


def test_counts_tokens_per_field_in_concatenated_text(spark, tokenizer):
    fields = [("A title", None, "The body of it")]
    docs = spark.createDataFrame(fields, "a string, b string, c string")
    text, spans = concat_fields_with_spans(["a", "b", "c"], " ")
    result = count_section_tokens(docs.withColumn("text", text), spans, tokenizer)
    assert tuple(result.select(*COUNT_COLUMNS).first()) == (7, 1, 1, [2, 0, 4])


def test_counts_tokens_for_all_edge_case_rows(spark, tokenizer, standard):
    docs = samples.with_clashing_columns(
        documents(spark, samples.make_edge_case_rows())
    )
    docs = docs.withColumn("n_tokens", F.lit("stale"))
    result = count_section_tokens(
        docs, find_section_spans("text", LINE_PATTERN), tokenizer
    ).collect()
    samples.assert_clashing_columns_preserved(result)
    assert len(result) == len(samples.make_edge_case_rows())
    for row in result:
        n_tokens = len(standard.encode(row.text or "", add_special_tokens=False))
        assert row.n_tokens == n_tokens == sum(row.section_tokens) + row.n_outside


def test_handles_empty_input_and_rejects_unknown_rule(spark, tokenizer):
    assert collect_token_counts(spark, tokenizer, []) == []
    with pytest.raises(ValueError, match="largest"):
        collect_token_counts(spark, tokenizer, [], "middle")


def test_report_matches_brute_force(spark, small_landing, standard):
    report = sentence_token_report(spark, small_landing)
    result = {doc_id: tuple(counts) for doc_id, *counts in report.collect()}
    for row in (
        read_table(spark, small_landing, "documents").where("n_chars < 4000").collect()
    ):
        sentences = [match.span() for match in re.finditer(SENTENCE_PATTERN, row.text)]
        assert result[row.doc_id] == reference_token_counts(
            standard, row.text, sentences
        )
