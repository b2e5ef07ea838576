"""End-to-end pipeline tests on a corpus seeded with a test case for each stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from stockstrata.storage.staging import materialize
from tests.llm import samples
from tests.llm.samples import documents, generate_prose


def test_each_stage_processes_previous_stage_output(spark, standard):
    passage = generate_prose(30, 60)
    injected_rows = [
        # Synthetic cases: low-quality text, a near-duplicate and a repeated passage.
        (20, "$$$ ".join(generate_prose(20).split()), "web"),
        (21, generate_prose(5, 60_000) + " Ul.", "web"),
        (22, f"{generate_prose(22)} {passage}", "web"),
        (23, f"{passage}\n{generate_prose(23)}\nRead more", "web"),
    ]
    docs = samples.with_clashing_columns(
        documents(spark, samples.make_edge_case_rows() + injected_rows)
    )
    input_columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())
        samples.assert_clashing_columns_preserved(stage_outputs[-1])
    cleaned, doc_deduped, passage_deduped, mixed, encoded = stage_outputs

    valid_ids = [1, 5, 6, 6, 7, 7, None, 2**62, 21, 22, 23]
    assert Counter(row.doc_id for row in cleaned) == Counter(valid_ids)
    assert Counter(row.doc_id for row in doc_deduped) == Counter(
        [1, 5, 6, 7, 7, None, 22, 23]
    )
    assert {
        (row.doc_id, row.text) for row in set(passage_deduped) - set(doc_deduped)
    } == {(23, f"\n{generate_prose(23)}")}
    n_words = [
        sum(len(row.text.split()) for row in rows) for rows in (passage_deduped, mixed)
    ]
    assert n_words[1] == 1.5 * n_words[0]
    assert max(Counter((row.doc_id, row.text) for row in mixed).values()) == 2
    decoded = Counter((row.doc_id, standard.decode(row.token_ids)) for row in encoded)
    assert decoded == Counter((row.doc_id, row.text) for row in mixed)


def test_returns_no_rows_when_all_documents_are_rejected(spark, tmp_path):
    docs = documents(spark, [(1, None), (2, "Too short.")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert result.collect() == []
