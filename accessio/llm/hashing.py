"""Fast 64-bit hashes of words and windows. Use them to find candidates, never to verify a match."""

from __future__ import annotations

import numpy as np
import xxhash

# The odd multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIX = 0xBF58476D1CE4E5B9
SECOND_MIX = 0x94D049BB133111EB
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values."""
    mixed = values * np.uint64(FIRST_MIX)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(SECOND_MIX)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_hashes(values: np.ndarray, window_size: int, stride: int = 1) -> np.ndarray:
    """Hash every window of ``window_size`` values spaced ``stride`` apart, by recursive doubling.

    The input values must already be well mixed.
    """
    if window_size == 1:
        return values
    num_windows = max(len(values) - (window_size - 1) * stride, 0)
    half_size = window_size // 2
    half_hashes = rolling_hashes(values, half_size, stride)
    hashes = half_hashes[:num_windows] * np.uint64(pow(GOLDEN, half_size, 2**64))
    hashes += half_hashes[half_size * stride :][:num_windows]
    if window_size % 2:
        hashes *= np.uint64(GOLDEN)
        hashes += values[(window_size - 1) * stride :]
    return hashes


def byte_window_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` bytes."""
    if window_size % 8:
        return rolling_hashes(mix64(data + np.uint64(1)), window_size)
    uint64_windows = _sliding_uint64(data)[: max(len(data) - 7, 0)].copy()
    return rolling_hashes(mix64(uint64_windows), window_size // 8, stride=8)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span. Optimized for short spans such as words."""
    uint64_windows = _sliding_uint64(data)
    lengths = ends - starts
    prefixes = uint64_windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes ^ mix64(lengths.view(np.uint64)))
    pending_indices = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining_bytes = lengths[pending_indices] - offset
        chunks = (
            uint64_windows[starts[pending_indices] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunks)
        pending_indices = pending_indices[remaining_bytes > 8]
    for index in pending_indices:
        hashes[index] = xxhash.xxh64_intdigest(data[starts[index] : ends[index]])
    return hashes


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
