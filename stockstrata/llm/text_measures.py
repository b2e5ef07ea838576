"""Basic text length and repetition metrics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from stockstrata.llm import batches, corpus

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"

_NGRAM_SIZE = 3


def text_measures(text: Column | str) -> Column:
    """Return a struct of ``MEASURES``, all 0 for a null text. Words are split on ASCII whitespace.

    The fields count words, code points in words, ``SYMBOLS`` characters, non-blank lines that
    duplicate an earlier line, and words in any trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in MEASURES)
    return batches.batch_udf(_compute_measures, schema)(corpus.sanitize_utf8(text))


def _compute_measures(texts: pa.Array) -> pa.Array:
    def sum_by_row(
        rows: np.ndarray, values: np.ndarray | pa.Array | None = None
    ) -> np.ndarray:
        return np.bincount(rows, values, len(texts)).astype(np.int64)

    words, word_rows = _flatten_non_blank(pc.ascii_split_whitespace(texts))
    lines, line_rows = _flatten_non_blank(pc.split_pattern(texts, "\n"))
    distinct_lines = np.unique(line_rows << 32 | _dictionary_encode(lines))
    return batches.struct_array(
        n_words=sum_by_row(word_rows),
        word_chars=sum_by_row(word_rows, pc.utf8_length(words)),
        n_symbols=pc.count_substring_regex(texts, f"[{SYMBOLS}]").cast(pa.int64()),
        n_dup_lines=sum_by_row(line_rows) - sum_by_row(distinct_lines >> 32),
        n_repeat_words=sum_by_row(
            word_rows, _mark_repeated_ngrams(_dictionary_encode(words), word_rows)
        ),
    )


def _flatten_non_blank(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and return the non-blank strings with their row indices."""
    strings = lists.flatten()
    non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(strings), "")
    return (
        strings.filter(non_blank),
        pc.list_parent_indices(lists).filter(non_blank).to_numpy(),
    )


def _dictionary_encode(strings: pa.Array) -> np.ndarray:
    return strings.dictionary_encode().indices.to_numpy()


def _mark_repeated_ngrams(word_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Flag the words in repeated n-grams, found by extending shorter repeated n-grams."""
    starts, ngram_ids = np.arange(len(word_ids)), rows
    text_ends = np.searchsorted(rows, rows, "right")
    for offset in range(_NGRAM_SIZE):
        in_bounds = starts + offset < text_ends[starts]
        ngram_keys = ngram_ids[in_bounds] << 32 | word_ids[starts[in_bounds] + offset]
        _, ngram_ids, counts = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[in_bounds][is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(_NGRAM_SIZE)] = True
    return mask
