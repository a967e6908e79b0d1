"""Vectorized 64-bit hashing of text spans. Each hash depends only on the content, never on its offset."""

import numpy as np

from kintrace.llm.blocks import sizes_to_bounds, concat_ranges

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_STEP = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers bijectively, so that every input bit affects all output bits."""
    mixed = values + np.uint64(_STEP)
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the next eight bytes at each offset, including the end offset, as a zero-padded little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash the bytes of each span by summing its eight-byte chunks, each mixed with its position in the span."""
    chunk_counts = (sizes + 7) >> 3
    bounds = sizes_to_bounds(chunk_counts)
    positions = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunks = read_uint64_windows(data)[np.repeat(starts, chunk_counts) + 8 * positions]
    partial = np.flatnonzero(sizes & 7)
    chunks[bounds[partial + 1] - 1] <<= (64 - 8 * (sizes[partial] & 7)).astype(
        np.uint64
    )
    position_keys = mix64(
        np.arange(chunk_counts.max(initial=0), dtype=np.uint64) + (seed << 32)
    )
    prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(mix64(chunks ^ position_keys[positions]), out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[bounds]) + sizes.astype(np.uint64))


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of `width` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    grams = np.zeros(count, np.uint64)
    for offset in range(width):
        grams *= _STEP
        grams += hashes[offset : offset + count]
    return mix64(grams)


def byte_gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of `width` consecutive bytes by repeatedly doubling the window."""
    covered = min(width, 8)
    grams = mix64(read_uint64_windows(data) << 8 * (8 - covered))
    while covered < width:
        step = min(covered, width - covered)
        grams = grams[:-step] * pow(_STEP, step | 1, 1 << 64) + grams[step:]
        covered = covered + step
    return grams[: max(len(data) - width + 1, 0)]


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
