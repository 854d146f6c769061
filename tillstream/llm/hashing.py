"""Vectorized 64-bit polynomial hashing of spans in a symbol array.

Identical spans have the same hash regardless of position. Collisions are possible.
"""

from functools import lru_cache

import numpy as np

from tillstream.llm import ragged

# Small enough for the intermediate arrays to fit in the CPU cache.
CHUNK_SYMBOLS = 60_000

_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that the high bits depend on all input bits."""
    return (values ^ (values >> np.uint64(32))) * _MIX_MULTIPLIER


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of `length` symbols."""
    n_ngrams = max(len(symbols) - length + 1, 0)
    sums, inverse_powers = _prefix_sums(symbols)
    return mix_bits((sums[length:] - sums[:n_ngrams]) * inverse_powers[:n_ngrams])


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each span. `starts` and `ends` must be in ascending order."""
    hashes = (ends - starts).astype(np.uint64)
    for chunk in ragged.chunk_slices(np.diff(ends, prepend=0), CHUNK_SYMBOLS):
        offset = starts[chunk.start]
        sums, inverse_powers = _prefix_sums(symbols[offset : ends[chunk.stop - 1]])
        local_starts = starts[chunk] - offset
        hashes[chunk] += (
            sums[ends[chunk] - offset] - sums[local_starts]
        ) * inverse_powers[local_starts]
    return mix_bits(hashes)


def _prefix_sums(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    powers, inverse_powers = _power_tables(
        1 << max(len(symbols), CHUNK_SYMBOLS).bit_length()
    )
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=sums[1:])
    return sums, inverse_powers


@lru_cache(maxsize=2)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(size + 1, _BASE, np.uint64))[1:]
    return powers, np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
