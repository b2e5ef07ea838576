"""Pre-tokenize texts into the words that byte-level BPE processes independently.

A word is a run of letters, digits or other symbols with an optional leading space, an English
contraction suffix, or whitespace. Splitting is vectorized over each batch by comparing the classes
of adjacent characters, and the words are zero-copy views of the batch's bytes.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from stockstrata.llm import batches

# Suffixes that form a single word with a word-initial apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# One sample per character class: letter, digit, other symbol and whitespace.
_CHAR_CLASS_SAMPLES = "a1!\t"
_WHITESPACE_CLASS = _CHAR_CLASS_SAMPLES.index("\t")
_char_class_cache: dict[int, int] = {}
_WORD_END_PATTERN = re.compile(rb"(?<=[!-~])\s")


def chunk_texts(
    texts: pa.Array, special: Collection[bytes], batch_bytes: int
) -> tuple[list[pa.Array], np.ndarray]:
    """Chunk texts into batches of about ``batch_bytes`` bytes, preserving word boundaries.

    Returns the batches and each text's offset into the combined sequence of chunks.
    """
    data, offsets = batches.flat_bytes(texts)
    search_starts = (
        ()
        if any(map(_WORD_END_PATTERN.search, special))
        else range(batch_bytes, len(data), batch_bytes)
    )
    split_points = [
        match.start()
        for pos in search_starts
        if (match := _WORD_END_PATTERN.search(data, pos, pos + batch_bytes))
    ]
    bounds = np.union1d(offsets, np.array(split_points, np.int64))
    chunks = batches.binary_array(data, bounds)
    batch_slices = batches.iter_slices(np.diff(bounds), batch_bytes)
    return [chunks[batch_slice] for batch_slice in batch_slices], np.searchsorted(
        bounds, offsets
    )


def split_words(
    texts: pa.Array, special: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 texts, returning the words and each text's offset into them.

    Each special token is a single word, and the text on either side is split independently.
    """
    data, offsets = batches.flat_bytes(texts)
    content = data.tobytes()
    code_points = np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    special_spans = np.searchsorted(
        char_offsets, _find_special_token_spans(content, offsets, special)
    )

    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[np.searchsorted(char_offsets, offsets)] = is_boundary[special_spans] = (
        True
    )
    is_word_start = _mark_word_starts(code_points, is_boundary)
    is_word_start[
        batches.concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    bounds = char_offsets[np.flatnonzero(is_word_start)]
    return batches.binary_array(data, bounds), np.searchsorted(bounds, offsets)


def _find_special_token_spans(
    content: bytes, offsets: np.ndarray, special: Collection[bytes]
) -> np.ndarray:
    present_tokens = sorted(
        (token for token in special if token in content), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_bounds = pairwise(offsets) if present_tokens else ()
    spans = [
        match.span()
        for bounds in text_bounds
        for match in pattern.finditer(content, *bounds)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _mark_word_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Build a word-start mask from a text-boundary mask. Both have an extra end-of-input entry."""
    char_classes = _classify_chars(code_points)
    is_whitespace = char_classes == _WHITESPACE_CLASS
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]

    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_word_start[positions + 1], is_word_start[positions + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(unique_code_points.max(initial=0) + 1, np.int8)
    class_lookup[unique_code_points] = [
        _classify_code_point(code_point) for code_point in unique_code_points.tolist()
    ]
    return class_lookup.take(code_points)


def _classify_code_point(code_point: int) -> int:
    """Return a code point's character class according to ``tokenizers``.

    That library defines the format, and its Unicode version differs from Python's.
    """
    if code_point not in _char_class_cache:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        class_matches = [
            len(pre_tokenize(sample + chr(code_point))) == 1
            for sample in _CHAR_CLASS_SAMPLES
        ]
        _char_class_cache[code_point] = class_matches.index(True)
    return _char_class_cache[code_point]
