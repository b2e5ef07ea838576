"""Tests for the lexicon, BPE merges and round trips, using ``tokenizers`` as the reference."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockstrata.llm.bpe import encode_documents, round_trip_report
from stockstrata.llm.corpus import read_table
from stockstrata.llm.lexicon import Lexicon, compile_lexicon
from stockstrata.llm.pretokenizer import chunk_texts, split_words
from stockstrata.llm.vocabulary import Vocabulary
from tests.llm import samples
from tests.llm.samples import documents

FRAGMENTS = [
    *"' '' s t re ve m ll d S the ing 1 23 ² . ! é 世 😀 <|endoftext|> <|endof text|>".split(),
    *" \n\t\x00\x1c\x85\xa0\u3000\u0301\u1c89",
    *("  ", "\r\n"),
    "ab" * 30,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary()


def group_ids_by_word(
    word_indices: np.ndarray, token_ids: np.ndarray, n_words: int
) -> list[list[int]]:
    return [token_ids[word_indices == i].tolist() for i in range(n_words)]


def mapped(entries: dict, directory: Path) -> Lexicon:
    (directory / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(str(directory / "lexicon"))


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, max_size=4))
def test_split_and_merge_match_reference_token_ids(vocabulary, standard, texts):
    words, offsets = split_words(pa.array(texts, pa.string()), vocabulary.special)
    ids_by_word = group_ids_by_word(*vocabulary.merge(words), len(words))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            sum(ids_by_word[start:end], [])
            == standard.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None)
@given(texts=st.lists(TEXTS, max_size=4), size=st.integers(1, 20))
def test_chunking_preserves_word_boundaries(vocabulary, texts, size):
    text_array = pa.array(texts, pa.string())
    special_tokens = vocabulary.special
    chunks, _ = chunk_texts(text_array, special_tokens, size)
    words = [
        word
        for chunk in chunks
        for word in split_words(chunk, special_tokens)[0].to_pylist()
    ]
    assert words == split_words(text_array, special_tokens)[0].to_pylist()


@settings(deadline=None)
@given(
    entries=st.dictionaries(
        st.text("ab\0é", max_size=5).map(str.encode),
        st.lists(st.integers(0, 3), min_size=1, max_size=4),
    ),
    others=st.lists(st.text("ab\0é", max_size=6).map(str.encode)),
)
def test_lexicon_lookup_matches_only_compiled_words(tmp_path_factory, entries, others):
    words = [*entries, *others]
    lexicon = mapped(entries, tmp_path_factory.mktemp("lexicon"))
    matches = lexicon.look_up(pa.array(words, pa.binary()))
    assert group_ids_by_word(*matches, len(words)) == [
        entries.get(word, []) for word in words
    ]


def test_lexicon_shares_common_suffixes(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    entries = {
        stem + suffix: [stem_id, suffix_id]
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    # Expected arcs: three initial letters, "alk", "ing", "ed", end-of-word and the final sentinel.
    assert mapped(entries, tmp_path).n_arcs == 3 + 3 + 3 + 2 + 1 + 1


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_edge_case_rows_round_trip(spark, tokenizer, standard):
    long_words = [
        "a" * 20_001,
        "".join(random.Random(0).choices("etaoin", k=20_000)),
        " " * 999,
    ]
    rows = samples.make_edge_case_rows() + [
        (50, text) for text in [*long_words, "a <|endoftext|> it's"]
    ]
    encoded = encode_documents(samples.with_clashing_columns(documents(spark, rows)))
    result = encoded.withColumn("decoded", tokenizer.decode("token_ids")).collect()
    samples.assert_clashing_columns_preserved(result)
    assert len(result) == len(rows)
    for row in result:
        assert (
            row.token_ids
            == standard.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.n_tokens, row.decoded) == (len(row.token_ids), row.text or "")


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer, standard):
    rng = random.Random(1)
    sequences = [rng.choices([*range(300), 50_256, 60_000], k=n) for n in range(60)]
    df = spark.createDataFrame(
        zip([*sequences, None, [None, -1, 64]]), "ids array<int>"
    )
    decoded = [
        text for text, in df.coalesce(1).select(tokenizer.decode("ids")).collect()
    ]
    assert decoded == [
        *standard.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(documents(spark, [])).collect() == []


def test_report_matches_reference_tokenizer(spark, small_landing, standard):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = set()
    for row in read_table(spark, small_landing, "documents").collect():
        ids = standard.encode(row.text, add_special_tokens=False).ids
        expected.add(
            (
                row.doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(row.text),
            )
        )
    assert (
        set(map(tuple, round_trip_report(spark, small_landing).collect())) == expected
    )
