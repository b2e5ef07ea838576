"""Byte-level BPE vocabulary: token byte sequences and merge rules."""

from __future__ import annotations

import heapq
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockstrata.llm import batches

DEFAULT_FILE = "byte_bpe_50k.json"

# Vocabulary files store these bytes as is. The rest are mapped to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_TO_LATIN_1 = {0x100 + i: byte for i, byte in enumerate(_UNPRINTABLE)}

_LONG_WORD_THRESHOLD = 48
_LOW_32_MASK = 2**32 - 1
_PAIR_SENTINEL = 2**62


class Vocabulary:
    """A BPE vocabulary loaded from a JSON file in the ``tokenizers`` library format.

    Attributes:
        tokens: The bytes of each token, indexed by id.
        special: Mapping of special tokens to ids. Each is a single token in any context.
    """

    def __init__(self, path: str | None = None) -> None:
        """Load a tokenizer file, defaulting to ``DEFAULT_FILE`` under ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_text("utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        self.special = {
            added["content"].encode(): added["id"] for added in config["added_tokens"]
        }
        id_to_bytes = {
            i: token.translate(_TO_LATIN_1).encode("latin-1")
            for token, i in vocab.items()
        }
        byte_to_id = {token: i for i, token in id_to_bytes.items() if len(token) == 1}
        id_to_bytes |= {i: token for token, i in self.special.items()}
        self.tokens = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        )
        self._byte_ids = np.array([byte_to_id[bytes([byte])] for byte in range(256)])

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._rank_of = {
            vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(merges)
        }
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._no_merge = len(merges)
        sorted_pairs = [
            *sorted(self._rank_of.items()),
            (_PAIR_SENTINEL, self._no_merge),
        ]
        self._sorted_pairs, self._pair_ranks = map(np.array, zip(*sorted_pairs))

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words by repeatedly merging the lowest-ranked pair, leftmost first.

        Returns the word index and id of each token. Tokens are ordered within each word, but
        words may be out of order.
        """
        sizes = np.diff(batches.get_offsets(words))
        is_special = pc.is_in(words, pa.array(self.special, words.type))
        is_long_or_special = (sizes > _LONG_WORD_THRESHOLD) | is_special.to_numpy(
            zero_copy_only=False
        )
        short_idx = np.flatnonzero(~is_long_or_special)
        n_tokens, ids = self._merge_in_step(words.take(short_idx))
        parts = [(np.repeat(short_idx, n_tokens), ids)]
        for word_idx in np.flatnonzero(is_long_or_special):
            word = words[word_idx].as_py()
            ids = (
                [self.special[word]]
                if word in self.special
                else self._merge_by_heap(word)
            )
            parts.append((np.full(len(ids), word_idx), ids))
        word_indices, ids = zip(*parts)
        return np.concatenate(word_indices), np.concatenate(ids)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        idx = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[idx] == pairs, self._pair_ranks[idx], self._no_merge
        )

    def _merge_in_step(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply one merge per word in each vectorized round. Return per-word token counts and ids."""
        data, offsets = batches.flat_bytes(words)
        ids = self._byte_ids[data]
        ranks = self._ranks(ids, np.roll(ids, -1))
        while True:
            ranks[offsets[1:] - 1] = self._no_merge
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < self._no_merge
            if not can_merge.any():
                return np.diff(offsets), ids
            positions = best_pairs[can_merge] & _LOW_32_MASK
            ids[positions] = self._merged_ids[ranks[positions]]
            ids = np.delete(ids, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            offsets = offsets - batches.sizes_to_offsets(can_merge)
            positions -= np.arange(len(positions))
            for left in (positions - 1, positions):
                ranks[left] = self._ranks(ids[left], ids.take(left + 1, mode="clip"))

    def _merge_by_heap(self, word: bytes) -> list[int]:
        """Encode one word with a heap in O(n log n), avoiding O(n^2) round-based merging."""
        byte_ids = self._byte_ids[np.frombuffer(word, np.uint8)]
        ids = byte_ids.tolist()
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), self._no_merge]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(rank << 32 | pos for pos, rank in enumerate(ranks))
        while heap and heap[0] >> 32 < self._no_merge:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if rank != ranks[pos]:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = int(self._merged_ids[rank]), None
            ranks[pos] = ranks[removed_pos] = self._no_merge
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < len(ids):
                    pair = ids[left] << 32 | ids[next_pos[left]]
                    ranks[left] = self._rank_of.get(pair, self._no_merge)
                    heapq.heappush(heap, ranks[left] << 32 | left)
        return [token for token in ids if token is not None]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("ignore_merges"),
    ]
    unsupported += [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[key]
        for token in config["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return tokenizer_type == ("BPE", "ByteLevel", True) and not any(unsupported)
