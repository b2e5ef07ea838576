"""Tests for the k-nearest-neighbour classifier against brute-force search and held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from stockstrata.llm.classifier import (
    NeighbourModel,
    fit_neighbours,
    quality_score_report,
    score_quality,
)
from stockstrata.llm.corpus import read_table
from stockstrata.llm.terms import term_frequencies
from tests.llm import samples
from tests.llm.samples import documents, generate_prose

LABEL_SCHEMA = "doc_id long, label int"


def generate_corrupted_text(seed: int) -> str:
    """Return prose that is deliberately corrupted for the test, in one of three ways."""
    words = generate_prose(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[1]} " * 70][seed % 3]


@pytest.fixture(scope="module")
def labelled(spark):
    docs = documents(
        spark,
        [
            (i, generate_corrupted_text(i) if i < 15 else generate_prose(i))
            for i in range(60)
        ],
    )
    return docs, spark.createDataFrame(
        [(i, int(i >= 15)) for i in range(60)], LABEL_SCHEMA
    )


def test_votes_match_brute_force_search():
    rng = np.random.default_rng(0)
    vectors, queries = rng.normal(size=(50, 6)), rng.normal(size=(20, 6))
    labels = rng.random(50)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for query, score in zip(
        queries, NeighbourModel(np.eye(6), vectors, labels).vote(queries, 5)
    ):
        similarities = [vector @ query / np.linalg.norm(query) for vector in vectors]
        neighbours = sorted(zip(similarities, labels))[-5:]
        weights = [
            (similarity / (1.01 - similarity)) ** 2 for similarity, _ in neighbours
        ]
        assert score == pytest.approx(
            np.average([label for _, label in neighbours], weights=weights)
        )


def test_term_frequencies_are_independent_of_batching():
    texts = [
        "same same",
        "same",
        "",
        " \n",
        generate_prose(1),
        generate_prose(1),
        "x" * 500,
    ]
    unbatched = [term_frequencies(pa.array([text]))[0] for text in texts]
    assert np.array_equal(term_frequencies(pa.array(texts)), unbatched)


def test_classifies_unseen_documents(spark, labelled):
    docs = documents(
        spark,
        [
            (i, generate_corrupted_text(i) if i % 2 else generate_prose(i))
            for i in range(100, 160)
        ],
    )
    scored = score_quality(docs, fit_neighbours(*labelled)).collect()
    assert all(row.predicted == 1 - row.doc_id % 2 for row in scored)


def test_fit_respects_max_examples_and_dimensions(labelled):
    assert fit_neighbours(*labelled, max_examples=7, dimensions=4).vectors.shape == (
        7,
        4,
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = samples.with_clashing_columns(
        documents(spark, samples.make_edge_case_rows())
    )
    label_rows = [
        (1, 1),
        (2, 0),
        (5, None),
        (6, 1),
        (6, 0),
        (7, 1),
        (None, 0),
        (404, 0),
    ]
    model = fit_neighbours(docs, spark.createDataFrame(label_rows, LABEL_SCHEMA))
    assert model.labels.tolist() == [1, 0, 0.5, 1]
    scored = score_quality(docs.withColumn("score", docs.lang), model).collect()
    samples.assert_clashing_columns_preserved(scored)
    assert len(scored) == len(samples.make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.score for row in scored if row.doc_id in (2, 3, 4)} == {0.625}
    assert len({(row.text, row.score) for row in scored}) == len(
        {row.text for row in scored}
    )


def test_empty_input_returns_no_rows_and_empty_model_gives_neutral_score(
    spark, labelled
):
    model = fit_neighbours(documents(spark, []), labelled[1])
    assert score_quality(documents(spark, []), model).collect() == []
    assert {row.score for row in score_quality(labelled[0], model).collect()} == {0.5}


def test_held_out_recall_is_high_for_both_classes(spark, sample_landing):
    labels = read_table(spark, sample_landing, "labels")
    rows = quality_score_report(spark, sample_landing).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for quality in (0, 1):
        correct = [
            row.predicted == quality
            for row in rows
            if row.held_out and row.quality == quality
        ]
        assert np.mean(correct) >= 0.95
