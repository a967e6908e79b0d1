"""Word shingle sets for a block of texts, with MinHash signatures and exact intersection sizes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kintrace.llm import blocks
from kintrace.llm.blocks import Words
from kintrace.llm.hashing import gram_hashes, mix64, span_hashes

_CELLS_PER_SLAB = 1 << 22


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace, lowercase A-Z, and return the hash of each word and the word count of each text."""
    data, text_bounds = blocks.flatten_strings(texts)
    lowered = data | blocks.is_ascii_letter(data).view(np.uint8) << 5
    words = Words.find(lowered, text_bounds, (data != 0x20) & (data - 0x09 > 4))
    return span_hashes(lowered, words.starts, words.sizes), words.counts


@dataclass(frozen=True)
class ShingleSets:
    """The 64-bit `hashes` of each text's distinct shingles, with `bounds` holding the offsets of each text's set."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build the shingle set of each text. A text with at least one word but fewer than `width` yields one shingle."""
        words, word_counts = word_hashes(texts)
        offsets = blocks.sizes_to_bounds(np.maximum(word_counts, width))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[blocks.concat_ranges(offsets[:-1], word_counts)] = words
        counts = np.maximum(word_counts - width + 1, word_counts > 0)
        hashes = gram_hashes(padded, width)[blocks.concat_ranges(offsets[:-1], counts)]
        bounds = blocks.sizes_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        distinct_idx = np.flatnonzero(
            blocks.run_starts(hashes, blocks.segment_ids(bounds))
        )
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, bounds))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        halves = [
            blocks.segment_sums(values, self.bounds).view(np.int64)
            for values in (self.hashes, mix64(self.hashes))
        ]
        return pa.StructArray.from_arrays(halves, ["high", "low"])

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return a row of `num_hashes` MinHash values per set, truncated to 16 bits. Empty sets get zeros."""
        non_empty = self.sizes > 0
        values = self.hashes.astype(np.uint32)
        starts = self.bounds[:-1][non_empty]
        min_hashes = np.zeros((num_hashes, len(non_empty)), np.uint32)
        for row, multiplier in zip(
            min_hashes,
            mix64(np.arange(num_hashes, dtype=np.uint64)).astype(np.uint32) | 1,
        ):
            row[non_empty] = np.minimum.reduceat(values * multiplier, starts)
        return min_hashes.T.astype(np.uint16, order="C")

    def overlaps(self) -> np.ndarray:
        """Return pairwise intersection sizes, computed as a matrix product over the shingles found in multiple sets."""
        order = np.argsort(self.hashes, kind="stable")
        is_run_start = blocks.run_starts(self.hashes[order])
        is_shared = ~(is_run_start & np.append(is_run_start, True)[1:])
        set_ids = blocks.segment_ids(self.bounds)[order[is_shared]]
        shingle_ids = np.cumsum(is_run_start[is_shared]) - 1
        n_sets = len(self.sizes)
        n_shingles = int(is_run_start[is_shared].sum())
        intersections = np.zeros((n_sets, n_sets), np.int64)
        step = max(_CELLS_PER_SLAB // n_sets, 1)
        for start in range(0, n_shingles, step):
            chunk = slice(*np.searchsorted(shingle_ids, [start, start + step]))
            incidence = np.zeros((n_sets, min(step, n_shingles - start)), np.float32)
            incidence[set_ids[chunk], shingle_ids[chunk] - start] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersections, self.sizes)
        return intersections
