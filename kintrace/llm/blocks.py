"""Helpers for processing texts as flat byte arrays within a task.

Spark sizes Arrow batches mainly by row count. This module splits them into blocks by byte size, so a task's working
memory scales with `BLOCK_BYTES` or its longest text. Throughout, `bounds` is an offsets array with one more entry than
there are segments: segment i spans `bounds[i]` to `bounds[i + 1]`, exclusive.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
PIECE_BYTES = 3 << 20

_WHITE_SPACE = re.compile(rb"\s")


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their bounds. The array must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and bounds. The inverse of `flatten_strings`."""
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def block_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> list[slice]:
    """Return consecutive slices of about `size` bytes each, without splitting any text."""
    starts = flatten_strings(texts)[1][:-1]
    split_points = np.flatnonzero(np.diff(starts // size, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*split_points, len(texts)])]


def row_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about `size` bytes in their `text` column, preserving row order."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], size):
            yield batch[row_slice]


def _find_next_whitespace(data: np.ndarray, place: int) -> int:
    match = _WHITE_SPACE.search(data, place)
    return match.start() if match else len(data)


def iter_chunks(
    texts: pa.Array,
    find_split: Callable[[np.ndarray, int], int] = _find_next_whitespace,
) -> Iterator[pa.Array]:
    """Yield a block's bytes in chunks, split where `find_split` allows. Only a very long text causes multiple chunks.

    Each chunk has one entry per text, holding the part of that text within the chunk (usually all or none of it).
    """
    data, bounds = flatten_strings(texts)
    split_points = [
        find_split(data, offset)
        for offset in range(PIECE_BYTES, len(data), PIECE_BYTES)
    ]
    for start, end in pairwise([0, *sorted({*split_points, len(data)})]):
        yield to_string_array(data[start:end], bounds.clip(start, end) - start)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    bounds = sizes_to_bounds(sizes)
    positions = np.repeat(starts - bounds[:-1], sizes)
    positions += np.arange(bounds[-1])
    return positions


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment's values along the last axis. Empty segments sum to 0."""
    non_empty = np.diff(bounds) > 0
    non_empty_sums = np.add.reduceat(values, bounds[:-1][non_empty], axis=-1)
    sums = np.zeros((*values.shape[:-1], len(non_empty)), non_empty_sums.dtype)
    sums[..., non_empty] = non_empty_sums
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of positions where any column differs from its previous value. The first is always True."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - ord("a") < 26


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a letter in any script. `data` must be valid UTF-8."""
    letter_mask = is_ascii_letter(data)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    characters = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<U1"
    )
    letter_mask[non_ascii_indices] = np.strings.isalpha(characters)[
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return letter_mask


@dataclass(frozen=True)
class Words:
    """The words in a block: their byte offsets (`starts`) and `sizes` in `data`, and the `bounds` of each text's words."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def find(
        cls, data: np.ndarray, text_bounds: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Split texts into words, defined as maximal runs of bytes within one text where `word_mask` is True."""
        in_word = np.append(word_mask, False)
        prev_in_word = np.insert(word_mask, 0, False)
        is_boundary = ~(in_word & prev_in_word)
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(in_word & is_boundary)
        ends = np.flatnonzero(prev_in_word & is_boundary)
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        sizes = self.sizes[selection]
        return to_string_array(
            self.data[concat_ranges(self.starts[selection], sizes)],
            sizes_to_bounds(sizes),
        )
