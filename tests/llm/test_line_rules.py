"""Tests for line- and document-level quality filters. The spam and notices here are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from stockstrata.llm.corpus import read_table
from stockstrata.llm.line_rules import (
    clean_documents,
    evaluate_documents,
    line_rule_report,
)
from stockstrata.llm.text_measures import MEASURES
from tests.comparison import get_physical_plan, collect_sorted_tuples
from tests.llm import samples
from tests.llm.samples import WORD, documents, generate_prose

LINE_RULE_CASES = {
    "Home | News | Sport | Weather.": "navigation_menu",
    "« Back to top": "navigation_label",
    "This site uses cookies to get better.": "boilerplate_notice",
    "©Example Press.": "boilerplate_notice",
    "They came early, because cookies were served.": None,
    "In terms of users, it is the largest.": None,
    "win$$$ big%%% now###.": "punctuation_symbols",
    "DO NOT MISS THIS OFFER.": "punctuation_shouting",
    "wow!! so!! cheap!!": "punctuation_shouting",
    "cheap flights hotels cars": "punctuation_missing",
    "He said: “It costs $5 & no more.”": None,
    "A sentence ends. Another breaks off": None,
    "这是一个句子。还有": None,
    "Il a dit « oui » puis « non », et il est reparti sans rien ajouter de plus"
    " à ce que nous savions.": None,
    "É.\r": None,
    "  ": None,
}


def reference_metrics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_each_line_triggers_expected_rule(spark):
    row = evaluate_documents(
        documents(spark, [(1, "\n".join(LINE_RULE_CASES))])
    ).first()
    assert dict(row.removed_lines) == {
        i: rule for i, rule in enumerate(LINE_RULE_CASES.values()) if rule
    }
    assert row.cleaned_text == "\n".join(
        line for line, rule in LINE_RULE_CASES.items() if not rule
    )


def test_metrics_match_brute_force(spark):
    rng, fragments = random.Random(0), [*"ab é\n\n  \t\r\x0b\x1c\xa0#<", "a b a "]
    rows = [
        (i, "".join(rng.choices(fragments, k=i % 40))) for i in range(400)
    ] + samples.make_edge_case_rows()
    for text, *metrics in (
        evaluate_documents(documents(spark, rows)).select("text", *MEASURES).collect()
    ):
        assert tuple(metrics) == reference_metrics(text)


def test_thresholds_are_inclusive(spark):
    def make_unique_words(n_words: int) -> str:
        return " ".join(f"w{i:05}" for i in range(n_words)) + "."

    texts = [
        *(make_unique_words(50), make_unique_words(49)),
        *("la " * 30 + make_unique_words(30), "la " * 31 + make_unique_words(30)),
        *(
            make_unique_words(100) + "\n" + "x" * 300,
            make_unique_words(100) + "\n" + "x" * 301,
        ),
    ]
    evaluated = evaluate_documents(documents(spark, list(enumerate(texts))))
    assert [
        flags
        for _, *flags in collect_sorted_tuples(
            evaluated, "doc_id", "base_failed", "kept"
        )
    ] == [
        *([False, True], [True, False]),
        *([False, True], [True, False]),
        *([False, True], [False, False]),
    ]


def test_cleaning_preserves_valid_documents_and_input_columns(spark):
    rows = [
        *samples.make_edge_case_rows(),
        (9, f"Home | News | Sport\n{generate_prose(9)}\n© Example Press", "web"),
    ]
    docs = samples.with_clashing_columns(documents(spark, rows))
    docs = docs.withColumn("kept", docs.lang)
    cleaned = clean_documents(docs)
    assert (
        cleaned.columns == docs.columns
        and get_physical_plan(cleaned).count(") ArrowEvalPython") == 1
    )
    actual = cleaned.collect()
    samples.assert_clashing_columns_preserved(actual)
    expected = [
        (doc_id, text)
        for doc_id, text, _ in samples.make_edge_case_rows()
        if len(text or "") > 99
    ]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        [*expected, (9, generate_prose(9))]
    )
    assert all((row.n_chars, row.kept) == (len(row.text), "en") for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert clean_documents(documents(spark, [])).collect() == []


def test_report_keeps_high_quality_and_rejects_low_quality_documents(
    spark, sample_landing
):
    labels = read_table(spark, sample_landing, "labels")
    rows = line_rule_report(spark, sample_landing).join(labels, "doc_id").collect()
    assert rows and all(
        row.kept == (row.quality == 1 and not row.base_failed) for row in rows
    )
