"""Run-length Burrows-Wheeler transform (BWT) index for computing matching statistics over byte strings.

The index stores one entry per run of equal symbols in the BWT, and samples the suffix array only at run
boundaries (Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs
bounded space", 2020). More repetitive input produces fewer runs.
"""

import numpy as np

from claimforge.llm.batches import sizes_to_offsets, expand_ranges, find_run_starts

POSITION_BITS = 21
MAX_SYMBOLS = 1 << POSITION_BITS


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. The text must end in a unique symbol."""
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(
            f"An index holds at most {MAX_SYMBOLS} symbols, not {len(symbols)}."
        )
    rank = np.append(symbols, 0).astype(np.int64)
    suffixes, rows, tied = (np.arange(len(symbols)) for _ in range(3))
    prefix_length = 1
    while len(rows):
        keys = np.sort(
            (rank.take(tied) << POSITION_BITS | rank.take(tied + prefix_length))
            << POSITION_BITS
            | tied
        )
        suffixes[rows] = tied = keys & (MAX_SYMBOLS - 1)
        is_group_start = np.diff(keys >> POSITION_BITS, prepend=-1, append=-1) != 0
        rank[tied] = np.maximum.accumulate(rows * is_group_start[:-1])
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        rows = rows.compress(still_tied)
        tied = tied.compress(still_tied)
        prefix_length = 2 * prefix_length
    return suffixes


class RunLengthIndex:
    """Index of the strings in ``data`` delimited by ``offsets``, for matches up to ``max_match_length`` bytes."""

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, max_match_length: int
    ) -> None:
        self.offsets = offsets
        self.lengths = np.diff(offsets)
        self.longest = max_match_length
        # Each string gets a unique terminator that sorts before all bytes, so row i is the empty suffix of string i.
        n_strings = len(self.lengths)
        self.terminators = offsets[1:] + np.arange(n_strings)
        self.text = np.zeros(len(data) + n_strings + 8, np.uint8)
        self.text[expand_ranges(self.terminators - self.lengths, self.lengths)] = data
        symbols = self.text[:-8].astype(np.int32) + n_strings
        symbols[self.terminators] = np.arange(n_strings)

        suffixes = suffix_array(symbols)
        bwt = np.maximum(symbols.take(suffixes - 1) - n_strings + 1, 0).astype(
            np.uint16
        )
        self.first_rows = find_run_starts(bwt)
        self.last_rows = np.append(self.first_rows[1:], len(bwt)) - 1
        self._link_runs(
            bwt[self.first_rows], suffixes[self.first_rows], suffixes[self.last_rows]
        )

    def _link_runs(
        self,
        run_symbols: np.ndarray,
        first_samples: np.ndarray,
        last_samples: np.ndarray,
    ) -> None:
        """Compute each run's LF-mapping offset and, from the samples, the longest common prefixes at its boundaries.

        LF maps a run as a block directly after the previous run of its symbol, so only its ends get new neighbours.
        """
        order = np.argsort(run_symbols, kind="stable")
        self.shift = np.empty_like(order)
        self.shift[order] = (
            sizes_to_offsets((self.last_rows - self.first_rows + 1)[order])[:-1]
            - self.first_rows[order]
        )
        same_symbol = run_symbols[order[1:]] == run_symbols[order[:-1]]
        previous_runs = order[:-1][same_symbol]
        next_runs = order[1:][same_symbol]
        self.match_above, self.match_below = np.zeros((2, len(order)), np.int32)
        lcp = 1 + self._common_prefixes(
            last_samples[previous_runs], first_samples[next_runs]
        )
        self.match_below[previous_runs] = self.match_above[next_runs] = lcp

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, comparing eight bytes at a time."""
        remaining = np.repeat(self.terminators, self.lengths + 1) - np.arange(
            len(self.text) - 8
        )
        limits = np.minimum(np.minimum(remaining[left], remaining[right]), self.longest)
        words = np.ndarray(len(self.text) - 7, "<u8", self.text, strides=1)
        lcp = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        while len(active):
            diff_bits = (
                words[left[active] + lcp[active]] ^ words[right[active] + lcp[active]]
            )
            lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            active = active[(diff_bits == 0) & (lcp[active] < limits[active])]
        return np.minimum(lcp, limits)

    def matching_statistics(self) -> np.ndarray:
        """For each byte offset, return the length of the longest match starting elsewhere, capped at ``self.longest``.

        All strings are streamed backwards through the index in lockstep. A suffix's longest match is with one of
        its two adjacent rows, and these neighbours are preserved while it stays inside a run (based on Boucher et
        al., "PHONI: streamed matching statistics with multi-genome references", 2021).
        """
        match_lengths = np.empty(self.offsets[-1], np.int32)
        rows = np.argsort(-self.lengths, kind="stable")
        ends = self.offsets[1:][rows]
        lcp_above = np.zeros_like(rows)
        lcp_below = np.zeros_like(rows)
        active_counts = np.searchsorted(
            -self.lengths[rows], -np.arange(self.lengths.max(initial=0))
        )
        for step, n_active in enumerate(active_counts.tolist(), start=1):
            rows = rows[:n_active]
            runs = np.searchsorted(self.last_rows, rows)
            lcp_above = np.where(
                rows == self.first_rows[runs],
                self.match_above[runs],
                lcp_above[:n_active] + 1,
            )
            lcp_below = np.where(
                rows == self.last_rows[runs],
                self.match_below[runs],
                lcp_below[:n_active] + 1,
            )
            match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + self.shift[runs]
        return np.minimum(match_lengths, self.longest)
