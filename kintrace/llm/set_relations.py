"""Exact Jaccard similarity join of two blocks of sets, using set relations to skip work (Wang et al., 2017).

Tokens follow one global order, rarest first, so any two similar sets share a token in their prefixes.

* An inverted index holds the prefixes. Each posting list is split into *skip blocks* of equal-size sets, sorted by
  token position. Once an entry has too few tokens remaining to match, the rest of its block is skipped.
* Highly similar sets are grouped, and only the group's leader is compared with the candidates in full. Every other
  member's overlaps are derived from the leader's by adding its extra tokens and subtracting its missing ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from kintrace.llm import blocks

_CELLS_PER_SLAB = 1 << 22


@dataclass(frozen=True)
class Threshold:
    """A Jaccard similarity threshold of `numerator / denominator`. Its predicates accept integer arrays or columns."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("the threshold must be above 0, and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def links(self, overlap, size_sum):
        """Return whether two sets with this `overlap`, whose sizes add up to `size_sum`, meet the threshold."""
        return (
            overlap * (self.numerator + self.denominator) >= size_sum * self.numerator
        )

    def may_link(self, overlap, size):
        """Return whether a set of `size` can meet the threshold with any set that shares at most `overlap` tokens."""
        return overlap * self.denominator >= size * self.numerator

    def least_overlap(self, size_sum: np.ndarray) -> np.ndarray:
        return -(-size_sum * self.numerator // (self.numerator + self.denominator))


@dataclass(frozen=True)
class OrderedSets:
    """Each set's full size and the `tokens` it shares with other sets, ordered rarest first and delimited by `bounds`."""

    tokens: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    def of(self, set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens of the given sets and, for each token, the index of its set in `set_ids`."""
        counts = self.bounds[set_ids + 1] - self.bounds[set_ids]
        return self.tokens[
            blocks.concat_ranges(self.bounds[set_ids], counts)
        ], np.repeat(np.arange(len(set_ids)), counts)

    def prefixes(
        self, set_ids: np.ndarray, threshold: Threshold
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the prefix tokens, their set ids, and the number of tokens remaining from each one onwards.

        A set's prefix holds the tokens that could be the first one shared with a similar set.
        """
        tokens, local_ids = self.of(set_ids)
        remaining = np.cumsum(np.bincount(local_ids, minlength=len(set_ids)))[
            local_ids
        ] - np.arange(len(tokens))
        in_prefix = threshold.may_link(remaining, self.sizes[set_ids][local_ids])
        return tokens[in_prefix], set_ids[local_ids[in_prefix]], remaining[in_prefix]


class PrefixSkipIndex:
    """An inverted index of set prefixes. Posting lists are split into skip blocks by set size and sorted by position."""

    def __init__(self, sets: OrderedSets, threshold: Threshold):
        tokens, set_ids, remaining = sets.prefixes(
            np.arange(len(sets.sizes)), threshold
        )
        sizes = sets.sizes[set_ids]
        order = np.lexsort((-remaining, sizes, tokens))
        is_block_start = blocks.run_starts(tokens[order], sizes[order])
        self._threshold = threshold
        self._holders = set_ids[order]
        self._starts = np.flatnonzero(is_block_start)
        self._tokens = tokens[order[is_block_start]]
        self._sizes = sizes[order[is_block_start]]
        self._places = (np.cumsum(is_block_start) - 1) << 32 | (sizes - remaining)[
            order
        ]

    def entries(
        self, tokens: np.ndarray, sizes: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        """Return the set id of each unskipped posting, given probe `tokens`, set `sizes` and `remaining` token counts."""
        order = np.argsort(tokens)
        token_starts = np.flatnonzero(blocks.run_starts(tokens[order]))
        min_sizes = np.minimum.reduceat(sizes[order], token_starts)
        max_remaining = np.maximum.reduceat(remaining[order], token_starts)
        begin, end = (
            np.searchsorted(self._tokens, tokens[order[token_starts]], side)
            for side in ("left", "right")
        )
        block_ids = blocks.concat_ranges(begin, end - begin)
        min_overlap = self._threshold.least_overlap(
            np.repeat(min_sizes, end - begin) + self._sizes[block_ids]
        )
        is_viable = min_overlap <= np.minimum(
            np.repeat(max_remaining, end - begin), self._sizes[block_ids]
        )
        block_ids, last_position = (
            block_ids[is_viable],
            (self._sizes[block_ids] - min_overlap)[is_viable],
        )
        stops = np.searchsorted(self._places, block_ids << 32 | last_position, "right")
        return self._holders[
            blocks.concat_ranges(
                self._starts[block_ids], stops - self._starts[block_ids]
            )
        ]


def find_similar_sets(
    probes: OrderedSets, indexed: OrderedSets, threshold: Threshold
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each group's members in `probes`, its candidates in `indexed`, and their overlap matrix.

    Pairs below the threshold get an overlap of zero. No similar pair is missed. Tokens are small non-negative integers.
    """
    index = PrefixSkipIndex(indexed, threshold)
    vocab_size = 1 + max(probes.tokens.max(initial=0), indexed.tokens.max(initial=0))
    lookup = _TokenLookup(vocab_size)
    for group in _group_by_leader(probes, lookup):
        tokens, set_ids, remaining = probes.prefixes(group, threshold)
        candidates = np.unique(index.entries(tokens, probes.sizes[set_ids], remaining))
        if len(candidates):
            overlaps = _compute_overlaps_from_deltas(
                *probes.of(group), *indexed.of(candidates), lookup
            )
            overlaps *= threshold.links(
                overlaps, probes.sizes[group, None] + indexed.sizes[candidates]
            )
            yield group, candidates, overlaps


class _TokenLookup:
    """Looks up token positions in a short list, using one reusable table that covers the whole vocabulary."""

    def __init__(self, vocab_size: int):
        self._table = np.full(vocab_size, -1, np.int32)

    def places(self, reference_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the index of each of `tokens` in `reference_tokens`, or -1 if it is absent."""
        self._table[reference_tokens] = np.arange(len(reference_tokens))
        positions = self._table[tokens]
        self._table[reference_tokens] = -1
        return positions


def _group_by_leader(sets: OrderedSets, lookup: _TokenLookup) -> Iterator[np.ndarray]:
    """Partition the sets into groups, each listed with its leader first.

    A set joins a group if its symmetric difference with the leader is smaller than its own token count. Similar sets
    usually have the same minimum token, so only sets with the same minimum are compared.
    """
    counts = np.diff(sets.bounds)
    min_tokens = np.minimum.reduceat(sets.tokens, sets.bounds[:-1])
    order = np.lexsort((-counts, min_tokens))
    for unassigned in np.split(
        order, np.flatnonzero(blocks.run_starts(min_tokens[order]))[1:]
    ):
        while len(unassigned):
            tokens, local_ids = sets.of(unassigned)
            leader_overlaps = np.bincount(
                local_ids, lookup.places(tokens[: counts[unassigned[0]]], tokens) >= 0
            )
            in_group = 2 * leader_overlaps > counts[unassigned[0]]
            yield unassigned[in_group]
            unassigned = unassigned[~in_group]


def _compute_overlaps_from_deltas(
    tokens: np.ndarray,
    member_ids: np.ndarray,
    candidate_tokens: np.ndarray,
    candidate_ids: np.ndarray,
    lookup: _TokenLookup,
) -> np.ndarray:
    """Compute the member-by-candidate overlap matrix from the leader's (member 0) overlaps and each member's delta."""
    leader_tokens = tokens[member_ids == 0]
    shape = (member_ids[-1] + 1, candidate_ids[-1] + 1)
    leader_overlaps = np.bincount(
        candidate_ids[lookup.places(leader_tokens, candidate_tokens) >= 0],
        minlength=shape[1],
    )
    overlaps = np.tile(leader_overlaps, (shape[0], 1))

    leader_positions = lookup.places(leader_tokens, tokens)
    is_added = leader_positions < 0
    is_missing = np.ones((shape[0], len(leader_tokens)), bool)
    is_missing[member_ids[~is_added], leader_positions[~is_added]] = False
    missing_rows, missing_positions = np.nonzero(is_missing)
    delta_tokens, delta_cols = np.unique(
        np.concatenate([tokens[is_added], leader_tokens[missing_positions]]),
        return_inverse=True,
    )
    delta_rows = np.concatenate([member_ids[is_added], missing_rows])
    signs = np.repeat([1, -1], [is_added.sum(), len(missing_rows)])

    candidate_cols = lookup.places(delta_tokens, candidate_tokens)
    candidate_ids = candidate_ids[candidate_cols >= 0]
    candidate_cols = candidate_cols[candidate_cols >= 0]
    slab_width = max(_CELLS_PER_SLAB // max(shape), 1)
    for slab in np.unique(candidate_cols // slab_width):
        delta_matrix, candidate_matrix = (
            np.zeros((n_rows, min(slab_width, len(delta_tokens))), np.float32)
            for n_rows in shape
        )
        delta_mask = delta_cols // slab_width == slab
        candidate_mask = candidate_cols // slab_width == slab
        delta_matrix[delta_rows[delta_mask], delta_cols[delta_mask] % slab_width] = (
            signs[delta_mask]
        )
        candidate_matrix[
            candidate_ids[candidate_mask], candidate_cols[candidate_mask] % slab_width
        ] = 1
        overlaps += (delta_matrix @ candidate_matrix.T).astype(np.int64)
    return overlaps
