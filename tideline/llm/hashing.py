"""Vectorized 64-bit hashing of short byte strings, deterministic across machines."""

import numpy as np

from tideline.llm.arrays import ragged_arange

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def chain(hashes: np.ndarray, next_values: np.ndarray | int) -> np.ndarray:
    """Extend each sequence hash with one more element."""
    return mix64(hashes * _GOLDEN_GAMMA + np.asarray(next_values, np.uint64))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span of `data`. Spans must be non-empty."""
    chunks = ragged_arange(np.zeros_like(starts), (lengths + 7) // 8)
    span_indices = chunks.row_numbers()
    byte_offsets = 8 * chunks.values
    remaining = lengths[span_indices] - byte_offsets
    contents = (
        _read_uint64_windows(data)[starts[span_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        chain(remaining.astype(np.uint64), contents), chunks.offsets[:-1]
    )


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` bytes in `data`."""
    hashed_bytes = min(width, 8)
    hashes = mix64(_read_uint64_windows(data) & _LOW_BYTE_MASKS[hashed_bytes])
    while hashed_bytes < width:
        step = min(hashed_bytes, width - hashed_bytes)
        hashes = chain(hashes[:-step], hashes[step:])
        hashed_bytes = hashed_bytes + step
    return hashes[: max(len(data) - width + 1, 0)]


def hash_windows_fast(data: np.ndarray, width: int) -> np.ndarray:
    """Like `hash_windows`, but faster and less uniform. Use where collisions only cost time."""
    hashed_bytes = min(width, 8)
    hashes = _read_uint64_windows(data) & _LOW_BYTE_MASKS[hashed_bytes]
    hashes *= _GOLDEN_GAMMA
    hashes ^= hashes >> np.uint64(32)
    while hashed_bytes < width:
        step = min(hashed_bytes, width - hashed_bytes)
        combined = hashes[:-step] * np.uint64(
            pow(int(_GOLDEN_GAMMA), hashed_bytes, 2**64)
        )
        combined += hashes[step:]
        hashes = combined
        hashed_bytes = hashed_bytes + step
    return hashes[: max(len(data) - width + 1, 0)]


def _read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
