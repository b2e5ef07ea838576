"""Hashed term-frequency vectors that capture both a text's vocabulary and its style.

Each word contributes one term to each of four feature families: the word itself; its length; its
shape (leading and trailing character classes); and repetition (of the previous word, and of an
earlier bigram). The first two have lower weights because they vary with topic and language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stockstrata.llm import batches
from stockstrata.llm.windows import mix_bits, to_uint64_words

FAMILY_SIZES = (640, 16, 364, 4)
FAMILY_WEIGHTS = (0.5, 0.5, 1, 2)
N_TERMS = sum(FAMILY_SIZES)

_MAX_WORD_LENGTH = 15
_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def _classify_byte(byte: int) -> int:
    """Map lowercase, uppercase, digit and non-ASCII bytes to one value per class; keep the rest."""
    ranges = (b"az", b"AZ", b"09", b"\x80\xff")
    return next((low for low, high in ranges if low <= byte <= high), byte)


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint64)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the weighted square roots of each text's relative term frequencies.

    Each family's vector has an L2 norm equal to its weight, or zero if the text has no words.
    """
    data, offsets = batches.flat_bytes(texts)
    data = np.insert(data, offsets[1:], ord(" "))
    starts, ends = (
        np.flatnonzero(np.diff(_IS_WHITESPACE.take(data), prepend=True))
        .reshape(-1, 2)
        .T
    )
    rows = batches.positions_to_rows(offsets + np.arange(len(offsets)), starts)

    word_hashes = _hash_words(data, starts, ends)
    penultimate = np.maximum(ends - 2, starts)
    shapes = (
        _BYTE_CLASSES[data[starts]] << 16
        | _BYTE_CLASSES[data[penultimate]] << 8
        | _BYTE_CLASSES[data[ends - 1]]
    )
    prev_hashes = np.roll(word_hashes, 1) * ~batches.mark_run_starts(rows)
    repeats = (word_hashes == prev_hashes) * 2 + _mark_repeated_words(
        mix_bits(prev_hashes) + word_hashes, rows
    )
    lengths = np.minimum(ends - starts, _MAX_WORD_LENGTH)

    families = (word_hashes >> 32, lengths, mix_bits(shapes) >> 32, repeats)
    counts = [
        np.bincount(
            rows * size + terms.astype(np.int64) % size, minlength=len(texts) * size
        )
        for terms, size in zip(families, FAMILY_SIZES)
    ]
    n_words = np.bincount(rows, minlength=len(texts)).clip(min=1)
    count_matrix = np.hstack(
        [part.reshape(-1, size) for part, size in zip(counts, FAMILY_SIZES)]
    )
    return np.sqrt(count_matrix / n_words[:, None]) * np.repeat(
        FAMILY_WEIGHTS, FAMILY_SIZES
    )


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word in eight-byte chunks, mixing in each chunk's distance from the word's end."""
    n_chunks = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, n_chunks) + 8 * batches.concat_ranges(0, n_chunks)
    remaining = (np.repeat(ends, n_chunks) - chunk_starts).astype(np.uint64)
    chunks = to_uint64_words(data)[chunk_starts] >> (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(
        mix_bits(mix_bits(chunks) + remaining), batches.sizes_to_offsets(n_chunks)[:-1]
    )


def _mark_repeated_words(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    is_repeated = np.ones(len(rows), bool)
    is_repeated[
        np.unique(rows << 48 | (hashes >> 16).astype(np.int64), return_index=True)[1]
    ] = False
    return is_repeated
