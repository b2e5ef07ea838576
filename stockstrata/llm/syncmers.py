"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer is ``k`` consecutive bytes of a text. It is an anchor if its minimum-hash s-mer (substring
of ``s`` bytes) is its first or last. Selection depends only on the k-mer, so a passage has the same
anchors in any context, and every passage of ``2k - s - 1`` bytes has at least one.

A fingerprint lists a text's anchors in order. Each is encoded as eight Base64 characters: 40 bits
of its hash and 8 bits for its distance from the previous anchor, which is at most ``k - s``.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from stockstrata.llm import batches, corpus
from stockstrata.llm.windows import window_hashes, window_minima

KMER_BYTES = 24
INNER_BYTES = 5

_HASH_BITS = 40
_ANCHOR_BYTES = 6
_ANCHOR_CHARS = 8
_WHOLE_TEXT_MARKER = 255
_PASSAGES_SCHEMA = "array<struct<start: long, other_start: long, length: long>>"


class _Anchors(NamedTuple):
    """The anchors of a batch of texts. Whole-text fallback anchors have position -1."""

    rows: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray


def fingerprint(
    text: Column | str, k: int = KMER_BYTES, s: int = INNER_BYTES
) -> Column:
    """Return the syncmer fingerprint of a full text, independent of other rows.

    A null or empty text has an empty fingerprint. Other texts with no anchor fall back to a
    whole-text hash, so short texts match only exact duplicates. Ties for the minimum s-mer count.
    """
    if not 0 < s < k < s + _WHOLE_TEXT_MARKER:
        raise ValueError(
            f"s must be positive and k from 1 to 254 above it, not s={s} and k={k}"
        )
    return batches.batch_udf(partial(_compute_fingerprints, k=k, s=s), "string")(
        corpus.or_empty(text)
    )


def anchors(fingerprints: Column | str) -> Column:
    """Decode a fingerprint into anchors with a byte ``position`` and ``hash``, for use in joins."""
    decode_udf = batches.batch_udf(
        _decode_anchor_lists, "array<struct<position: long, hash: long>>"
    )
    return decode_udf(corpus.or_empty(fingerprints))


def compare_fingerprints(
    left: Column | str, right: Column | str, k: int = KMER_BYTES
) -> Column:
    """Compare two fingerprints built with the same ``k`` and ``s``, treating null as empty.

    The n-th occurrence of an anchor on the left matches its n-th on the right. Returns a struct of
    ``likeness``, the fraction of all anchors that are matched (1 for identical texts), and
    ``passages``, the byte spans of consecutive matches with the same spacing in both texts.
    """
    compare_udf = batches.batch_udf(
        partial(_compare_batch, k=k), f"likeness double, passages {_PASSAGES_SCHEMA}"
    )
    return compare_udf(corpus.or_empty(left), corpus.or_empty(right))


def _compute_fingerprints(texts: pa.Array, k: int, s: int) -> pa.Array:
    data, offsets = batches.flat_bytes(texts)
    chunk_starts = range(0, len(data) + 1, batches.SLICE_SIZE)
    syncmers = [_find_closed_syncmers(data, start, k, s) for start in chunk_starts]
    starts, hashes = map(np.concatenate, zip(*syncmers))
    rows = batches.positions_to_rows(offsets, starts)
    in_bounds = starts + k <= offsets[rows + 1]
    starts = starts[in_bounds]
    hashes = hashes[in_bounds]
    rows = rows[in_bounds]
    gaps = starts - np.where(
        batches.mark_run_starts(rows), offsets[rows], np.roll(starts, 1)
    )

    counts = np.bincount(rows, minlength=len(texts))
    fallback_rows = np.flatnonzero((counts == 0) & (np.diff(offsets) > 0))
    fallback_hashes = [
        xxh64_intdigest(data[offsets[row] : offsets[row + 1]]) for row in fallback_rows
    ]
    insert_idx = np.searchsorted(rows, fallback_rows)
    hashes = np.insert(hashes, insert_idx, np.array(fallback_hashes, np.uint64))
    gaps = np.insert(gaps, insert_idx, _WHOLE_TEXT_MARKER)
    counts[fallback_rows] = 1

    packed = (hashes >> (64 - _HASH_BITS) << 8 | gaps.astype(np.uint64)).astype("<u8")
    encoded = b64encode(
        packed.view(np.uint8).reshape(-1, 8)[:, :_ANCHOR_BYTES].tobytes()
    )
    encoded_offsets = batches.sizes_to_offsets(counts) * _ANCHOR_CHARS
    return batches.binary_array(encoded, encoded_offsets).view(pa.string())


def _find_closed_syncmers(
    data: np.ndarray, start: int, k: int, s: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the anchors that start in one chunk of the data."""
    chunk = data[start : start + batches.SLICE_SIZE + k - 1]
    smer_hashes = window_hashes(chunk, s)
    minima = window_minima(smer_hashes, k - s + 1)
    positions = np.flatnonzero(
        (smer_hashes[: len(minima)] == minima) | (smer_hashes[k - s :] == minima)
    )
    return start + positions, window_hashes(chunk, k)[positions]


def _decode_anchors(fingerprints: pa.Array) -> _Anchors:
    encoded, encoded_offsets = batches.flat_bytes(fingerprints)
    anchor_bytes = np.frombuffer(b64decode(encoded), np.uint8).reshape(
        -1, _ANCHOR_BYTES
    )
    packed = np.pad(anchor_bytes, [(0, 0), (0, 8 - _ANCHOR_BYTES)]).view("<i8").ravel()
    offsets = encoded_offsets // _ANCHOR_CHARS
    gaps = packed & 0xFF
    rows = np.repeat(np.arange(len(fingerprints)), np.diff(offsets))
    cumulative_gaps = batches.sizes_to_offsets(gaps)
    positions = np.where(
        gaps == _WHOLE_TEXT_MARKER,
        -1,
        cumulative_gaps[1:] - cumulative_gaps[offsets[rows]],
    )
    return _Anchors(rows, positions, packed >> 8)


def _decode_anchor_lists(fingerprints: pa.Array) -> pa.Array:
    rows, positions, hashes = _decode_anchors(fingerprints)
    items = batches.struct_array(position=positions, hash=hashes)
    return batches.group_items_by_row(items, rows, len(fingerprints))


def _compare_batch(ones: pa.Array, others: pa.Array, k: int) -> pa.Array:
    left = _decode_anchors(ones)
    right = _decode_anchors(others)
    left_idx, right_idx = _match_anchors(left, right)
    n_anchors = np.bincount(
        np.concatenate([left.rows, right.rows]), minlength=len(ones)
    )
    n_matched = 2 * np.bincount(left.rows[left_idx], minlength=len(ones))
    similarity = np.divide(
        n_matched, n_anchors, out=np.ones(len(ones)), where=n_anchors > 0
    )

    has_position = left.positions[left_idx] >= 0
    left_idx = left_idx[has_position]
    right_idx = right_idx[has_position]
    rows = left.rows[left_idx]
    left_pos = left.positions[left_idx]
    right_pos = right.positions[right_idx]
    match_idx = np.arange(len(left_idx))
    is_start = batches.mark_run_starts(
        rows, left_idx - match_idx, right_idx - match_idx, right_pos - left_pos
    )
    lengths = left_pos[np.roll(is_start, -1)] + k - left_pos[is_start]
    passages = batches.struct_array(
        start=left_pos[is_start], other_start=right_pos[is_start], length=lengths
    )
    return batches.struct_array(
        likeness=similarity,
        passages=batches.group_items_by_row(passages, rows[is_start], len(ones)),
    )


def _match_anchors(left: _Anchors, right: _Anchors) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of the matched anchors, ordered by left index."""
    left_keys, right_keys = (
        side.rows << _HASH_BITS | side.hashes for side in (left, right)
    )
    left_order, right_order = (
        np.argsort(keys, kind="stable") for keys in (left_keys, right_keys)
    )
    left_keys, right_keys = left_keys[left_order], right_keys[right_order]
    occurrence = np.arange(len(left_keys)) - np.searchsorted(left_keys, left_keys)
    candidate_idx = np.searchsorted(right_keys, left_keys) + occurrence
    is_matched = np.append(right_keys, -1).take(candidate_idx, mode="clip") == left_keys
    left_to_right = np.full(len(left_keys), -1)
    left_to_right[left_order[is_matched]] = right_order[candidate_idx[is_matched]]
    left_idx = np.flatnonzero(left_to_right >= 0)
    return left_idx, left_to_right[left_idx]
