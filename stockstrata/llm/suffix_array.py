"""Blockwise suffix sorting with a difference cover, after Kärkkäinen (2007).

Only a sample of the suffixes is ranked in advance: those whose position, modulo ``PERIOD``, is in
``COVER``. For any two positions, a common shift of less than one period maps both to sampled ones.
Two suffixes that match for a full period can therefore be compared by sample rank, regardless of
their common prefix length, and each bucket can be sorted without holding the others in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from stockstrata.llm.batches import mark_run_starts
from stockstrata.llm.windows import to_uint64_words

# A perfect difference set: every residue is the difference of two of its members.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

_SHIFTS = np.array(
    [
        [
            next(
                s
                for s in range(PERIOD)
                if {(a + s) % PERIOD, (b + s) % PERIOD} <= set(COVER)
            )
            for b in range(PERIOD)
        ]
        for a in range(PERIOD)
    ]
)
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))
_RANK_BITS = 34
_SAMPLES_PER_BUCKET = 32


class SuffixSorter:
    """Sorts the suffixes of a single text of up to 2 GiB of arbitrary bytes."""

    def __init__(self, text: np.ndarray) -> None:
        self._length = len(text)
        self._words = to_uint64_words(text, beyond=PERIOD)
        self._rank_sample()

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions, about ``bucket_size`` entries at a time.

        Suffixes with the same eight-byte prefix are placed in the same bucket.
        """
        prefixes = self._words[starts].astype(np.uint64)
        sample = np.sort(prefixes[:: max(bucket_size // _SAMPLES_PER_BUCKET, 1)])
        splitters = np.unique(sample[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET])
        bucket_ids = np.searchsorted(splitters, prefixes).astype(
            np.min_scalar_type(len(splitters))
        )
        del prefixes
        for bucket_id in range(len(splitters) + 1):
            order = self._by_first_period(starts[bucket_ids == bucket_id])
            self._break_ties(order)
            if len(order.positions):
                yield order.positions

    def agree_with_previous(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Flag suffixes whose first ``length`` bytes (at least eight) match the previous suffix."""
        matches = np.arange(1, len(positions))
        for depth in [*range(0, length - 8, 8), length - 8]:
            words = self._words[depth:]
            matches = matches[
                words[positions[matches]] == words[positions[matches - 1]]
            ]
        mask = np.zeros(len(positions), bool)
        mask[matches] = True
        return mask

    def _by_first_period(self, positions: np.ndarray) -> _PartialOrder:
        order, depth = _PartialOrder(positions), 0
        while depth < PERIOD and len(order.tied):
            key_bits = order.free_bits() // 8 * 8
            order.refine(
                self._words[depth:][order.tied_positions()] >> np.uint64(64 - key_bits),
                key_bits,
            )
            depth += key_bits // 8
        return order

    def _rank_sample(self) -> None:
        """Rank sampled suffixes by prefix doubling; whole-period shifts stay within the sample."""
        sample = (np.arange(0, self._length, PERIOD)[:, None] + COVER).ravel()
        order = self._by_first_period(sample[sample < self._length])
        self._ranks = np.zeros(len(sample), np.int32)
        changed = np.arange(len(order.positions))
        depth = PERIOD
        while len(changed):
            self._ranks[_get_sample_index(order.positions[changed])] = order.ranks[
                changed
            ]
            changed = order.tied
            order.refine(self._rank(order.tied_positions() + depth) + depth, _RANK_BITS)
            depth *= 2

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return sampled suffix ranks. Ranks decrease past the end of the text so prefixes sort first."""
        ranks = self._ranks.take(_get_sample_index(positions), mode="clip")
        return np.where(positions < self._length, ranks, self._length - 1 - positions)

    def _break_ties(self, order: _PartialOrder) -> None:
        """Quicksort all tied groups at once, comparing by the ranks at each pair's common shift."""
        rng = np.random.default_rng(0)
        while len(order.tied):
            positions = order.tied_positions()
            sizes = np.bincount(order.groups)
            pivot = positions[np.cumsum(sizes) - 1 - rng.integers(sizes)][order.groups]
            shift = _SHIFTS[positions % PERIOD, pivot % PERIOD]
            order.refine(
                np.sign(self._rank(positions + shift) - self._rank(pivot + shift)) + 1,
                2,
            )


class _PartialOrder:
    """Partially sorted suffix positions, with unresolved ties tracked as contiguous groups.

    Attributes:
        positions: The positions in their current sort order.
        ranks: The start index of each position's group.
        tied: The indices of the positions that are still tied.
        groups: The group id of each tied index.
    """

    def __init__(self, positions: np.ndarray) -> None:
        self.positions = positions
        self.ranks = np.zeros(len(positions), np.int32)
        self.tied = np.arange(len(positions))
        self.groups = np.zeros(len(positions), np.int64)

    def tied_positions(self) -> np.ndarray:
        return self.positions[self.tied]

    def free_bits(self) -> int:
        """Return the number of bits left for a sort key packed into 64 bits with the group id."""
        return 64 - int(self.groups[-1]).bit_length()

    def refine(self, keys: np.ndarray, key_bits: int) -> None:
        """Sort each tied group by key and split it where the keys differ."""
        packed = (self.groups.view(np.uint64) << np.uint64(key_bits)) | keys.astype(
            np.uint64
        )
        order = np.argsort(packed)
        self.positions[self.tied] = self.tied_positions()[order]
        is_group_start = mark_run_starts(packed[order])
        self.ranks[self.tied] = np.maximum.accumulate(self.tied * is_group_start)
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        self.tied, self.groups = (
            self.tied[still_tied],
            np.cumsum(is_group_start[still_tied]) - 1,
        )


def _get_sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(COVER) + _COVER_INDEX[positions - periods * PERIOD]
