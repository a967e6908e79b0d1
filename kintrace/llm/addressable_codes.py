"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant first, and high-order zero chunks are dropped. Level k stores the
k-th chunk of every value that has one, plus a continuation bitmap. A value's index in the next level is the number of
set bits before it, which a rank directory provides without scanning the bitmap.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from kintrace.llm.blocks import sizes_to_bounds

# The rank directory stores one cumulative popcount per eight 64-bit words of the bitmap.
_WORDS_PER_RANK = 8
_BITS_PER_RANK = 64 * _WORDS_PER_RANK


@dataclass(frozen=True)
class Level:
    """One encoding level: `width`-bit `chunks`, the `continued` bitmap, and its 32-bit rank directory `ranks`.

    Byte order and bit order are both little-endian. The last level has no bitmap or rank directory.
    """

    width: int
    chunks: bytes
    continued: bytes
    ranks: bytes

    def all_chunks(self, count: int) -> np.ndarray:
        packed = np.frombuffer(self.chunks, np.uint8)
        lanes = [
            packed >> shift & (1 << self.width) - 1 for shift in range(0, 8, self.width)
        ]
        return np.stack(lanes, axis=1).ravel()[:count].astype(np.uint32)

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            np.frombuffer(self.chunks, np.uint8)[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.continued, np.uint8)[indices >> 3] >> (indices & 7) & 1
            == 1
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Return the number of continuation bits set before each index."""
        block_ids, bit_offsets = np.divmod(indices, _BITS_PER_RANK)
        words = np.frombuffer(self.continued, "<u8").reshape(-1, _WORDS_PER_RANK)[
            block_ids
        ]
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_RANK), 0, 64
        )
        popcounts = np.bitwise_count(words << (64 - prefix_bits).astype(np.uint64))
        return np.frombuffer(self.ranks, "<u4")[block_ids] + popcounts.sum(
            axis=1, dtype=np.int64
        )


def validate_widths(widths: Sequence[int]) -> None:
    if sum(widths) < 32 or not set(widths) <= {1, 2, 4, 8}:
        raise ValueError(
            "chunk widths must be 1, 2, 4 or 8 bits, and add up to 32 at least"
        )


def encode(values: np.ndarray, widths: Sequence[int]) -> list[Level]:
    """Encode unsigned 32-bit values, using as many levels as the largest value requires."""
    width, *remaining_widths = widths
    chunks = _pack_chunks(values.astype(np.uint8) & (1 << width) - 1, width)
    high_bits = values >> width
    has_next = high_bits > 0
    if not has_next.any():
        return [Level(width, chunks, b"", b"")]
    bitmap = np.packbits(
        np.pad(has_next, (0, -len(has_next) % _BITS_PER_RANK)), bitorder="little"
    )
    ranks = sizes_to_bounds(np.bitwise_count(bitmap.view("<u8")))[
        :-1:_WORDS_PER_RANK
    ].astype("<u4")
    level = Level(width, chunks, bitmap.tobytes(), ranks.tobytes())
    return [level, *encode(high_bits.compress(has_next), remaining_widths)]


def decode(levels: Sequence[Level], count: int) -> np.ndarray:
    """Decode all `count` values in order."""
    level, *remaining_levels = levels
    values = level.all_chunks(count)
    if remaining_levels:
        indices = np.flatnonzero(
            np.unpackbits(
                np.frombuffer(level.continued, np.uint8), bitorder="little"
            ).view(bool)
        )
        values[indices] |= decode(remaining_levels, len(indices)) << level.width
    return values


def values_at(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at `indices`. The cost per lookup is independent of the number of stored values."""
    level, *remaining_levels = levels
    values = level.chunks_at(indices)
    if remaining_levels:
        has_next = level.continues_at(indices)
        values[has_next] |= (
            values_at(remaining_levels, level.rank(indices[has_next])) << level.width
        )
    return values


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    chunks_per_byte = 8 // width
    lanes = np.pad(chunks, (0, -len(chunks) % chunks_per_byte)).reshape(
        -1, chunks_per_byte
    )
    return sum(
        lanes[:, lane] << lane * width for lane in range(chunks_per_byte)
    ).tobytes()
