"""A run-length index (r-index; Gagie, Navarro and Prezza, 2020) for matching a set of strings against itself.

The index is a run-length encoded Burrows-Wheeler transform (BWT), with the suffix array sampled only at the first and
last row of each run. Its size is proportional to the number of runs, which is small for repetitive text.
"""

from dataclasses import dataclass

import numpy as np

from kintrace.llm.blocks import run_starts
from kintrace.llm.hashing import read_uint64_windows

# Symbols are nine bits wide: 0 is padding, 1 is the string terminator, and byte values start at 2.
_TERMINATOR, _FIRST_BYTE, _SYMBOL_BITS = 1, 2, 9
# Suffixes with a common prefix this long usually come from duplicate passages and keep matching much further.
_COPY_DEPTH = 28


@dataclass(frozen=True)
class RunLengthIndex:
    """The BWT runs: their `symbols`, their row `bounds`, and the suffix array samples at their first and last rows.

    `text` is the concatenated strings, each followed by a terminator byte. `ends` is the sorted terminator positions.
    """

    text: np.ndarray
    ends: np.ndarray
    symbols: np.ndarray
    bounds: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(
        cls,
        data: np.ndarray,
        string_bounds: np.ndarray,
        twice: np.ndarray | None = None,
    ) -> "RunLengthIndex":
        """Index one or more strings concatenated in `data`, followed by a second copy of those flagged in `twice`."""
        symbols = np.insert(
            data.astype(np.uint16) + _FIRST_BYTE, string_bounds[1:], _TERMINATOR
        )
        suffix_array = _build_suffix_array(symbols)
        if twice is not None:
            symbols, suffix_array = _append_copied_symbols(
                symbols, suffix_array, np.repeat(twice, np.diff(string_bounds) + 1)
            )
        bwt = symbols[suffix_array - 1]
        bounds = np.append(np.flatnonzero(run_starts(bwt)), len(bwt))
        text = (symbols - _FIRST_BYTE).astype(np.uint8)
        ends = np.flatnonzero(symbols == _TERMINATOR)
        return cls(
            text,
            ends,
            bwt[bounds[:-1]],
            bounds,
            suffix_array[bounds[:-1]],
            suffix_array[bounds[1:] - 1],
        )

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte, the length of the longest substring starting there that also occurs elsewhere.

        Matches never cross string boundaries. A suffix's longest match is with an adjacent suffix array row. The text
        is scanned backwards: an LF step from inside a run preserves both neighbours, so both matches keep their end
        positions. A neighbour changes only at a run boundary, where the suffix is sampled, and the new neighbour comes
        from the sample of the nearest run with the same symbol.
        """
        positions = np.arange(len(self.text))
        ends_by_direction = []
        for samples, lengths in zip(
            (self.first_samples, self.last_samples), self._matches_at_run_ends()
        ):
            match_ends = np.full(len(positions), len(positions))
            match_ends[samples - 1], match_ends[self.ends] = (
                samples - 1 + lengths,
                self.ends,
            )
            ends_by_direction.append(np.minimum.accumulate(match_ends[::-1])[::-1])
        return np.delete(np.maximum(*ends_by_direction) - positions, self.ends)

    def _matches_at_run_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's longest common prefix (LCP) lengths after one LF step.

        The first array compares the run's first row with the row above, and the second its last row with the row below.
        """
        order = np.argsort(self.symbols, kind="stable")
        lcp_above, lcp_below = np.zeros((2, len(order)), np.int64)
        prev_runs, next_runs = order[:-1], order[1:]
        same_symbol = (self.symbols[prev_runs] == self.symbols[next_runs]) & (
            self.symbols[prev_runs] != _TERMINATOR
        )
        prev_runs = prev_runs[same_symbol]
        next_runs = next_runs[same_symbol]
        lcp_below[prev_runs] = lcp_above[next_runs] = 1 + self._common_extension(
            self.last_samples[prev_runs], self.first_samples[next_runs]
        )
        return lcp_above, lcp_below

    def _common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common extension of each pair of positions, capped at the end of either string."""
        next_end = np.repeat(self.ends, np.diff(self.ends, prepend=-1))
        max_lengths = np.minimum(next_end[left] - left, next_end[right] - right)
        chunks = read_uint64_windows(self.text)
        lengths = np.zeros_like(max_lengths)
        active = np.arange(len(max_lengths))
        while len(active):
            diff_bits = (
                chunks[left[active] + lengths[active]]
                ^ chunks[right[active] + lengths[active]]
            )
            lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            active = active[(diff_bits == 0) & (lengths[active] < max_lengths[active])]
        return np.minimum(lengths, max_lengths)


def _append_copied_symbols(
    symbols: np.ndarray, suffix_array: np.ndarray, copy_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append the symbols in `copy_mask`. Each copied suffix sorts right after its original, so no re-sort is needed."""
    copy_positions = np.where(copy_mask, len(symbols) - 1 + np.cumsum(copy_mask), -1)
    interleaved = np.column_stack([suffix_array, copy_positions[suffix_array]]).ravel()
    return np.concatenate([symbols, symbols[copy_mask]]), interleaved.compress(
        interleaved >= 0
    )


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, 2007), re-sorting only tied suffixes."""
    n_symbols = len(symbols)
    depth = 63 // _SYMBOL_BITS
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(n_symbols, np.int64)
    for offset in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + n_symbols]
    tied = np.argsort(keys)
    rows = np.arange(1, n_symbols + 1)
    ranks = np.zeros(n_symbols + 1, np.int32)
    keys = keys[tied]
    while len(tied):
        is_group_start = run_starts(keys)
        ranks[tied] = group_ranks = np.maximum.accumulate(rows * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied, rows = tied[still_tied], rows[still_tied]
        skip = (
            _count_tied_steps(tied, is_group_start[still_tied], ranks)
            if depth >= _COPY_DEPTH and len(tied)
            else 0
        )
        keys = group_ranks[still_tied] << 32 | ranks.take(
            tied + skip + depth, mode="clip"
        )
        order = np.argsort(keys, kind="stable")
        tied = tied[order]
        keys = keys[order]
        depth = 2 * depth
    suffix_array = np.empty(n_symbols, np.int64)
    suffix_array[ranks[:n_symbols] - 1] = np.arange(n_symbols)
    return suffix_array


def _count_tied_steps(
    tied: np.ndarray, is_group_start: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return, for each group of tied suffixes, how far they can advance and still be guaranteed to tie.

    A group whose successors all tie sorts in the same order as those successors. Skipping a whole chain of such
    groups resolves a duplicate passage in one iteration.
    """
    group_starts = np.flatnonzero(is_group_start)
    successor_ranks = ranks[tied + 1]
    diverges = np.logical_or.reduceat(
        run_starts(successor_ranks) & ~is_group_start, group_starts
    )
    stop_positions = np.arange(len(ranks))
    stop_positions[
        tied[np.repeat(~diverges, np.diff(group_starts, append=len(tied)))]
    ] = len(ranks)
    return np.minimum.accumulate(stop_positions[::-1])[::-1][tied] - tied
