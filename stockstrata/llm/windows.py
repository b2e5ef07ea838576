"""Sliding-window hashes and minima, computed by repeatedly doubling the window width."""

from __future__ import annotations

import numpy as np

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` bytes."""
    current_width = min(width, 8)
    hashes = to_uint64_words(data)[
        : max(len(data) - current_width + 1, 0)
    ] >> np.uint64(64 - 8 * current_width)
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = mix_bits(hashes[:-step])
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return mix_bits(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def to_uint64_words(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Return the eight bytes at each position as a big-endian uint64, preserving sort order.

    The data is zero-padded, and ``beyond`` extra positions can be read past its end.
    """
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, ">u8", padded, strides=1)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively so that the high bits depend on all input bits."""
    mixed = values >> np.uint64(31)
    mixed ^= values
    mixed *= _HASH_MULTIPLIER
    return mixed
