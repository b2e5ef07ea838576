"""Split texts into pieces so that identical byte windows fall in pieces with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings, which depends
only on the window's content. A piece is a run of consecutive windows with the same anchor. A run
is packed into one integer, ``start * 2**32 + end``, where ``end`` is the exclusive upper bound of
its window start positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stockstrata.llm.batches import (
    SLICE_SIZE,
    sizes_to_offsets,
    get_offsets,
    concat_ranges,
    positions_to_rows,
    mark_run_starts,
    iter_slices,
)
from stockstrata.llm.windows import window_hashes, window_minima

MAX_PIECE_WINDOWS = 2048

_LOW_32_MASK = 2**32 - 1


class Pieces(NamedTuple):
    """Runs of windows, given as positions in a batch of concatenated texts.

    ``uses`` counts the distinct anchor positions selected by a piece's windows. It exceeds one
    when the text repeats within a short distance.
    """

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    uses: np.ndarray


def pack_runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack each run's start and end into one integer."""
    return starts << 32 | ends


def unpack_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of packed runs."""
    return runs >> 32, runs & _LOW_32_MASK


def complement_runs(
    offsets: np.ndarray, runs: pa.Array | None, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the window runs not covered by each text's ``runs``."""
    starts = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    ends = offsets[1:]
    if runs is not None:
        run_starts, run_ends = unpack_runs(runs.flatten().to_numpy())
        text_starts = np.repeat(offsets[:-1], np.diff(get_offsets(runs)))
        starts = np.sort(np.concatenate([starts, text_starts + run_starts]))
        ends = np.sort(np.concatenate([ends, text_starts + run_ends]))
    gap_starts = np.concatenate([[0], ends])[:-1]
    is_nonempty = gap_starts < starts
    return gap_starts[is_nonempty], starts[is_nonempty]


def split_into_pieces(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    anchor_width: int,
) -> Iterator[Pieces]:
    """Split window runs into pieces, with memory use independent of run length."""
    chunk_counts = -((starts - ends) // MAX_PIECE_WINDOWS)
    starts = (
        np.repeat(starts, chunk_counts)
        + concat_ranges(0, chunk_counts) * MAX_PIECE_WINDOWS
    )
    ends = np.minimum(starts + MAX_PIECE_WINDOWS, np.repeat(ends, chunk_counts))
    if len(starts):
        for batch_slice in iter_slices(ends - starts + width, SLICE_SIZE // 4):
            yield _split_run_batch(
                data, starts[batch_slice], ends[batch_slice], width, anchor_width
            )


def _split_run_batch(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    anchor_width: int,
) -> Pieces:
    text = np.concatenate(
        [data[start : end + width - 1] for start, end in zip(starts, ends)]
    )
    offsets = sizes_to_offsets(ends - starts + width - 1)
    window_ends = offsets[1:] - width + 1

    hashes = window_hashes(text, anchor_width).view(np.int64)
    leftmost_minima = window_minima(
        hashes & ~_LOW_32_MASK | np.arange(len(hashes)), width - anchor_width + 1
    )
    is_boundary = np.append(mark_run_starts(leftmost_minima), True)
    is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
    bounds = np.flatnonzero(is_boundary)

    run_ids = positions_to_rows(offsets, bounds[:-1])
    in_run = bounds[:-1] < window_ends[run_ids]
    segment_starts = bounds[:-1][in_run]
    segment_ends = bounds[1:][in_run]
    run_ids = run_ids[in_run]
    anchors = hashes[leftmost_minima[segment_starts] & _LOW_32_MASK]

    first_idx = np.flatnonzero(mark_run_starts(anchors, run_ids))
    counts = np.diff(first_idx, append=len(anchors))
    shifts = (starts - offsets[:-1])[run_ids[first_idx]]
    return Pieces(
        segment_starts[first_idx] + shifts,
        segment_ends[first_idx + counts - 1] + shifts,
        anchors[first_idx],
        counts,
    )
