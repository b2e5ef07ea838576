"""A minimal acyclic transducer from words to token ids, stored in a single memory-mapped file.

Each arc consumes a byte or the end-of-word marker and emits ids. An id is emitted as soon as all
words reachable through an arc share it. States with identical arcs are then merged, so words share
both prefixes and suffixes (Mihov and Maurel, 2001).

The file is an array of 32-bit integers: the start state and the number of arcs; each arc's key,
which encodes its state and label, in ascending order; each arc's target; the offsets of the arcs'
outputs; and the outputs themselves.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from stockstrata.llm import batches

_END_OF_WORD = 256
_NUM_LABELS = 257
_SENTINEL_KEY = 2**31 - 1
_INT32_DTYPE = np.dtype("<i4")


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal transducer that maps each word to its token ids."""
    states = {b"": 0}
    keys = array("i")
    targets = array("i")
    offsets = array("i", [0])
    outputs = array("i")

    def get_or_create_state(arcs: list[tuple[int, int, tuple[int, ...]]]) -> int:
        """Return the unique state with these ``(label, target, ids)`` arcs, creating it if needed."""
        flattened = (
            n for label, target, ids in arcs for n in (label, target, len(ids), *ids)
        )
        signature = array("i", flattened).tobytes()
        if signature not in states:
            states[signature] = len(states)
            for label, target, ids in arcs:
                keys.append(states[signature] * _NUM_LABELS + label)
                targets.append(target)
                outputs.extend(ids)
                offsets.append(len(outputs))
        return states[signature]

    def build_state(words: list[bytes], depth: int) -> tuple[int, tuple[int, ...]]:
        """Return the state after the words' first ``depth`` bytes, and the ids emitted so far."""
        branches = []
        for byte, group in groupby(words, lambda word: word[depth : depth + 1]):
            if byte:
                branches.append((byte[0], *build_state(list(group), depth + 1)))
            else:
                branches.append((_END_OF_WORD, 0, tuple(entries[next(group)])))
        output_prefix = commonprefix([ids for _, _, ids in branches]) if depth else ()
        arcs = sorted(
            (label, state, ids[len(output_prefix) :]) for label, state, ids in branches
        )
        return get_or_create_state(arcs), output_prefix

    start, _ = build_state(sorted(entries), 0)
    # Append a sentinel arc that matches no key, so binary search always returns a valid index.
    sections = (
        [start, len(keys) + 1],
        keys,
        [_SENTINEL_KEY],
        targets,
        [0],
        offsets,
        offsets[-1:],
        outputs,
    )
    return np.concatenate(sections).astype(_INT32_DTYPE).tobytes()


class Lexicon:
    """A compiled, memory-mapped lexicon, shared by all processes on a machine without parsing."""

    def __init__(self, path: str) -> None:
        buffer = np.asarray(np.memmap(path, _INT32_DTYPE, "r"))
        self._start, self.n_arcs = buffer[:2].tolist()
        sections = np.split(
            buffer[2:], np.cumsum([self.n_arcs, self.n_arcs, self.n_arcs + 1])
        )
        self._keys, self._targets, self._offsets, self._outputs = sections

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up a batch of words, returning the word index and id of each token of those found.

        Each word's tokens are in order, but not contiguous.
        """
        data, offsets = batches.flat_bytes(words)
        labels = np.insert(data.astype(_INT32_DTYPE), offsets[1:], _END_OF_WORD)
        active = np.arange(len(words))
        found = np.zeros(len(words), bool)
        positions = offsets[:-1] + active
        states = np.full(len(words), self._start, _INT32_DTYPE)
        transitions = [(active[:0], active[:0])]
        while len(active):
            keys = states * _NUM_LABELS + labels.take(positions, mode="clip")
            arcs = np.searchsorted(self._keys, keys)
            matched = np.flatnonzero(self._keys[arcs] == keys)
            active = active[matched]
            positions = positions[matched] + 1
            arcs = arcs[matched]
            states = self._targets[arcs]
            found[active[states == 0]] = True
            transitions.append((active, arcs))
        word_indices, arcs = map(np.concatenate, zip(*transitions))
        n_ids = (self._offsets[arcs + 1] - self._offsets[arcs]) * found[word_indices]
        return (
            np.repeat(word_indices, n_ids),
            self._outputs[batches.concat_ranges(self._offsets[arcs], n_ids)],
        )
