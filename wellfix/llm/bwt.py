"""Longest common prefix (LCP) array construction from the Burrows-Wheeler transform (BWT) of a size-limited text.

Interval expansion follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform" (2013), and stops at a given length.
"""

import numpy as np

from wellfix.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)

# Two ranks and a position must fit into one 64-bit sort key.
MAX_SYMBOLS = 1 << 21


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array by prefix doubling. Suffixes sharing their first `depth` symbols may be in any order."""
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"Cannot sort more than {MAX_SYMBOLS} suffixes at once.")
    position_bits = (len(text) - 1).bit_length()
    positions = np.arange(len(text), dtype=np.uint64)
    ranks = (np.cumsum(np.bincount(text) > 0) - 1).astype(np.uint32)[text]
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.astype(np.uint64)
        for step in range(1, ranks_per_key):
            shifted_ranks = ranks[step * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffix_array = (keys & ((1 << position_bits) - 1)).view(np.int64)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return suffix_array
        keys >>= position_bits
        ranks[suffix_array[0]] = 0
        ranks[suffix_array[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint32)


class RunLengthBWT:
    """A run-length encoded BWT. Repetitive text produces few runs."""

    def __init__(self, text: np.ndarray, suffix_array: np.ndarray):
        bwt = text[suffix_array - 1]
        self._offsets = run_offsets(bwt)
        self._run_of = offsets_to_segment_ids(self._offsets)
        symbols = bwt[self._offsets[:-1]]
        by_symbol = np.argsort(symbols, kind="stable")

        # Precompute each run's last-to-first (LF) mapping shift, and the previous and next runs of the same symbol.
        self._shift = -self._offsets[:-1]
        self._shift[by_symbol] += lengths_to_offsets(np.diff(self._offsets)[by_symbol])[
            :-1
        ]
        is_same_symbol = symbols[by_symbol[1:]] == symbols[by_symbol[:-1]]
        prev_runs = by_symbol[:-1][is_same_symbol]
        next_runs = by_symbol[1:][is_same_symbol]
        self._previous = np.full(len(symbols), -1)
        self._next = np.full(len(symbols), len(symbols))
        self._previous[next_runs], self._next[prev_runs] = prev_runs, next_runs

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intervals of all one-symbol left extensions of the given disjoint suffix array intervals."""
        first_run = self._run_of[starts]
        last_run = self._run_of[ends - 1]
        interval_ids, run_ids = expand_ranges(first_run, last_run + 1)
        start_idx = np.flatnonzero(self._previous[run_ids] < first_run[interval_ids])
        end_idx = np.flatnonzero(self._next[run_ids] > last_run[interval_ids])
        start_runs = run_ids[start_idx]
        end_runs = run_ids[end_idx]
        new_starts = (
            np.maximum(starts[interval_ids[start_idx]], self._offsets[start_runs])
            + self._shift[start_runs]
        )
        new_ends = (
            np.minimum(ends[interval_ids[end_idx]], self._offsets[end_runs + 1])
            + self._shift[end_runs]
        )
        # The new intervals are also disjoint, so sorting pairs each start with its end.
        return np.sort(new_starts), np.sort(new_ends)


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at `max_length`.

    The text must end with a sentinel that is smaller than all other symbols. Intervals are expanded
    breadth first, so an interval end first appears at the length where the adjacent suffixes diverge.
    """
    bwt = RunLengthBWT(text, suffix_array)
    lcp = np.full(len(text) + 1, max_length, np.int32)
    lcp[[0, -1]] = 0
    starts = np.array([0])
    ends = np.array([len(text)])
    for length in range(max_length):
        starts, ends = bwt.extend(starts, ends)
        is_new = lcp[ends] == max_length
        starts, ends = starts[is_new], ends[is_new]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:-1]
