"""Fixtures for the reference ``tokenizers`` tokenizer and one built from a small corpus."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
import tokenizers

from stockstrata.llm.bpe import Tokenizer, build_tokenizer
from stockstrata.llm.vocabulary import DEFAULT_FILE
from tests.llm.samples import documents, generate_prose


@pytest.fixture(scope="session")
def standard() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    docs = documents(
        spark,
        [
            (doc_id, generate_prose(doc_id) + " it's<|endoftext|>")
            for doc_id in range(20)
        ],
    )
    return build_tokenizer(docs, lexicon_words=300)
