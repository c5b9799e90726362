"""A full-text index over integer symbols: suffix order, Burrows-Wheeler transform, wavelet ranks.

Symbol 0 is a break.  No match crosses a break, and breaks are ordered by
their position, so suffixes need comparing only up to their next break.
"""

from __future__ import annotations

import numpy as np

# Every so many text positions, one suffix position is stored for locating.
SAMPLE_EVERY = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; the last symbol must be a break.

    Prefix doubling on packed keys: each round sorts only the suffixes that
    still share their rank with another one.
    """
    n = len(symbols)
    place = max(1, int(n - 1).bit_length())
    width = max(1, int(symbols.max(initial=0)).bit_length())
    depth = min(n, max(1, (63 - place) // width))
    key, alive = np.zeros(n, np.int64), np.ones(n, bool)
    for step in range(depth):
        ahead = np.zeros(n, np.int64)
        ahead[:n - step] = symbols[step:]
        alive &= ahead > 0
        key = (key << width) | np.where(alive, ahead, 0)
    key = np.sort((key << place) | np.arange(n))
    order = key & ((1 << place) - 1)
    key >>= place
    ended = ~alive[order]  # such a suffix met its break: it differs from all others
    fresh = np.concatenate([[True], (key[1:] != key[:-1]) | ended[1:]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    while True:
        shared = ~fresh
        shared[:-1] |= ~fresh[1:]
        slots = np.flatnonzero(shared)
        if not len(slots):
            return order
        at = order[slots]
        if 3 * place <= 63:
            packed = np.sort((rank[at] << (2 * place)) | (rank[at + depth] << place) | at)
            at, both = packed & ((1 << place) - 1), packed >> place
            new = np.concatenate([[True], both[1:] != both[:-1]])
        else:  # one very long text: keys no longer fit into one number
            at = at[np.lexsort((rank[at + depth], rank[at]))]
            first, second = rank[at], rank[at + depth]
            new = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        order[slots], fresh[slots] = at, new
        rank[at] = np.maximum.accumulate(np.where(new, slots, 0))
        depth *= 2


class WaveletRanks:
    """Occurrences of a symbol before a position, over one bit plane for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, width: int):
        self.width, self.n, self.planes = width, len(symbols), []
        for bit in range(width - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed.view(np.uint8)[:(len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.planes.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.firsts = self._descend(np.arange(1 << width), np.zeros(1 << width, np.int64))

    @staticmethod
    def _ones(packed, before, at):
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def _descend(self, symbols, at):
        for bit, packed, before, zeros in self.planes:
            ones = self._ones(packed, before, at)
            at = np.where((symbols >> bit) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols, at):
        """How often each symbol stands before its position."""
        return self._descend(symbols, at) - self.firsts[symbols]

    def symbol_and_rank(self, at):
        symbols = np.zeros(len(at), np.int64)
        for bit, packed, before, zeros in self.planes:
            ones = self._ones(packed, before, at)
            one = (packed[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            symbols |= one.astype(np.int64) << bit
            at = np.where(one, zeros + ones, at - ones)
        return symbols, at - self.firsts[symbols]


class FullTextIndex:
    """Backward search for phrases and locating of their occurrences."""

    def __init__(self, symbols: np.ndarray, width: int):
        order = suffix_order(symbols)
        last = symbols[order - 1]  # the symbol before each suffix; the text ends with a break
        self.ranks = WaveletRanks(last, width)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << width))])
        kept = (order % SAMPLE_EVERY == 0) | (last == 0)
        self.rows, self.positions = np.flatnonzero(kept), order[kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For right-aligned phrases (rows of symbols), their ranges ``[low, high)`` in suffix order."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.ranks.n, np.int64)
        for back in range(1, phrases.shape[1] + 1 if len(phrases) else 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbols = phrases[live, -back]
            low[live] = self.before[symbols] + self.ranks.rank(symbols, low[live])
            high[live] = self.before[symbols] + self.ranks.rank(symbols, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the nearest stored position."""
        found, walked, todo = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(todo):
            slot = np.minimum(np.searchsorted(self.rows, rows), len(self.rows) - 1)
            stored = self.rows[slot] == rows
            found[todo[stored]] = self.positions[slot[stored]] + walked
            todo, rows = todo[~stored], rows[~stored]
            symbols, ranks = self.ranks.symbol_and_rank(rows)
            rows, walked = self.before[symbols] + ranks, walked + 1
        return found
