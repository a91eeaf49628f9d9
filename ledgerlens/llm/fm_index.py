"""FM-index of a sequence of integers: which patterns occur, how often and where.

The Burrows-Wheeler transform is held in a wavelet matrix. A pattern is
searched from its last symbol to its first; places come from suffix positions
kept for every ``SAMPLE``-th position and steps back to the next kept one.
"""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.wavelet import BitPlane, WaveletMatrix

SAMPLE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Only suffixes that are still tied are sorted again. Symbols must be smaller
    than the length of the sequence.
    """
    n = len(symbols)
    counts = np.bincount(symbols, minlength=1)
    rank = (np.cumsum(counts) - counts)[symbols]
    tied, slots, out, step = np.arange(n), np.arange(n), np.empty(n, np.int64), 1
    bits = np.uint64(n.bit_length())
    while len(tied):
        after = tied + step
        second = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        if 3 * int(bits) <= 64:
            key = ((rank[tied].astype(np.uint64) << bits | second.astype(np.uint64)) << bits) | tied.astype(np.uint64)
            key.sort()
            tied = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            pair = key >> bits
        else:
            pair = rank[tied].astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)
            order = np.argsort(pair, kind="stable")
            tied, pair = tied[order], pair[order]
        out[slots] = tied
        new = np.concatenate(([True], pair[1:] != pair[:-1]))
        rank[tied] = np.maximum.accumulate(np.where(new, slots, 0))
        again = ~(new & np.concatenate((new[1:], [True])))
        tied, slots, step = tied[again], slots[again], step * 2
    return out


class FMIndex:
    def __init__(self, bwt: WaveletMatrix, first: np.ndarray, sampled: BitPlane, samples: np.ndarray):
        """``first``: for each symbol, the number of smaller symbols in the sequence."""
        self.bwt, self.first, self.sampled, self.samples = bwt, first, sampled, samples

    @classmethod
    def build(cls, symbols: np.ndarray) -> FMIndex:
        """The last symbol must occur nowhere else and be 0, so that the order of suffixes is that of rotations."""
        order = suffix_array(symbols)
        counts = np.bincount(symbols)
        kept = order % SAMPLE == 0
        return cls(WaveletMatrix.build(symbols.astype(np.uint32)[order - 1]), np.cumsum(counts) - counts, BitPlane.pack(kept), order[kept])

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of sorted suffixes that begin with each pattern.

        ``patterns`` has a row for each pattern, its symbols at the right end;
        a symbol of -1 occurs nowhere.
        """
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.bwt.length, np.int64)
        for k in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((lengths >= k) & (high > low))
            if not len(live):
                break
            symbol = patterns[live, -k]
            known = symbol >= 0
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            start, lo, hi = self.bwt.descend(symbol, np.zeros(len(live), np.int64), low[live], high[live])
            low[live], high[live] = self.first[symbol] + lo - start, self.first[symbol] + hi - start
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of sorted suffixes."""
        out, steps, live = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(live):
            found = self.sampled.get(rows)
            out[live[found]] = self.samples[self.sampled.rank1(rows[found])] + steps
            live, rows = live[~found], rows[~found]
            symbol, at = self.bwt.access(rows)
            start = self.bwt.descend(symbol, np.zeros(len(rows), np.int64))[0]
            rows, steps = self.first[symbol] + at - start, steps + 1
        return out
