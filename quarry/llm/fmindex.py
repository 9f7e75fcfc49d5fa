"""A compressed full-text index over words (FM-index) in numpy.

The text is a sequence of symbols: words are numbers from 1, and 0 ends each
piece. The suffixes are sorted, and the symbols in front of them (the
Burrows-Wheeler transform) stand in a wavelet matrix of packed bits. A pattern is
an interval of suffixes, and all operations work on arrays of intervals at once.
"""

from __future__ import annotations

import numpy as np

#: Numbers below this fit three times into 63 bits.
PACKED = 1 << 21


def _order(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The places in order of two keys below or at ``len(first)``, ties by place."""
    if len(first) >= PACKED:
        return np.lexsort((second, first))
    packed = first.astype(np.int64) << 42 | second.astype(np.int64) << 21 | np.arange(len(first))
    packed.sort()
    return packed & (PACKED - 1)


def sort_suffixes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The suffixes in order of their first ``depth`` symbols, up to the end of their piece.

    Also returns the ranks by 1, 2, 4, ... symbols, and how many words follow at each place.
    """
    n = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    room = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n)
    rank = symbols.astype(np.int64)
    if rank.max(initial=0) >= n:
        rank = np.unique(rank, return_inverse=True)[1]
    second, levels, span = np.zeros(n, np.int64), [], 1
    while True:
        order = _order(rank, second)
        a, b = rank[order], second[order]
        new = np.zeros(n, np.int64)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        rank = np.empty(n, np.int64)
        rank[order] = new.cumsum()
        levels.append(rank.astype(np.int32))
        if span >= depth or new.sum() == n - 1:
            return order, levels, room
        # A suffix that ended goes before those that go on.
        second = np.where(room >= span, np.append(rank[span:], np.zeros(min(span, n), np.int64))[:n] + 1, 0)
        span *= 2


def common_prefixes(order: np.ndarray, levels: list[np.ndarray], room: np.ndarray) -> np.ndarray:
    """How many words each suffix shares with the one before it in order; -1 at both ends."""
    a, b = order[:-1].copy(), order[1:].copy()
    last = len(room) - 1
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][a] == levels[level][b]
        same &= room[a] >= 1 << level
        a[same] += 1 << level
        b[same] += 1 << level
        np.minimum(a, last, out=a)
        np.minimum(b, last, out=b)
    return np.concatenate([[-1], b - order[1:], [-1]])


class WaveletMatrix:
    """Counts of a symbol up to a place, from one row of packed bits per binary digit."""

    def __init__(self, symbols: np.ndarray):
        self.digits = max(1, int(symbols.max(initial=0)).bit_length())
        self.words, self.before, self.zeros = [], [], []
        now = symbols.astype(np.int32)
        for digit in range(self.digits - 1, -1, -1):
            ones = (now >> digit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            self.words.append(packed)
            self.before.append(np.append(0, np.bitwise_count(packed).cumsum(dtype=np.int64))[:-1])
            self.zeros.append(len(ones) - int(ones.sum()))
            now = np.concatenate([now[~ones], now[ones]])

    def _ones(self, level: int, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[level][word] + np.bitwise_count(self.words[level][word] & below)

    def follow(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where ``place`` comes to lie among the copies of ``symbol`` in the last row."""
        for level in range(self.digits):
            ones = self._ones(level, place)
            place = np.where(symbol >> (self.digits - 1 - level) & 1, self.zeros[level] + ones, place - ones)
        return place

    def distinct(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct symbols of every interval, in order: interval, symbol and where both bounds come to lie."""
        owner, symbol = np.arange(len(low)), np.zeros(len(low), np.int64)
        for level in range(self.digits):
            a, b = self._ones(level, low), self._ones(level, high)
            pair = lambda zero, one: np.stack([zero, one], axis=1).ravel()
            low, high = pair(low - a, self.zeros[level] + a), pair(high - b, self.zeros[level] + b)
            full = low < high
            owner, symbol = np.repeat(owner, 2)[full], pair(symbol << 1, symbol << 1 | 1)[full]
            low, high = low[full], high[full]
        return owner, symbol, low, high


class FMIndex:
    """Intervals of the suffixes that start with a pattern; patterns grow by a word in front."""

    def __init__(self, symbols: np.ndarray, depth: int, matching: bool = False):
        """Index patterns of up to ``depth`` words; ``matching`` also lets patterns shrink at their end."""
        order, levels, room = sort_suffixes(symbols, depth)
        self.size = len(symbols)
        #: The symbol in front of each suffix; the first suffix has the end of the last piece.
        self.preceding = symbols[order - 1]
        self.matrix = WaveletMatrix(self.preceding)
        counts = np.bincount(symbols)
        #: The first suffix that starts with each symbol.
        self.first = np.append(0, counts.cumsum())
        every = np.arange(len(counts))
        self.shift = self.first[:-1] - self.matrix.follow(every, np.zeros(len(counts), np.int64))
        if matching:
            self.common = common_prefixes(order, levels, room)
            self._find_smaller()

    def _find_smaller(self) -> None:
        """For every border between suffixes, the nearest ones on both sides with a shorter common prefix."""
        self.left, self.right = np.zeros(self.size + 1, np.int64), np.full(self.size + 1, self.size)
        common = self.common.astype(np.int16) if self.common.max(initial=0) < 1 << 15 else self.common
        for depth in range(1, int(self.common.max(initial=0)) + 1):
            here = np.flatnonzero(common == depth)
            if len(here):
                shorter = np.flatnonzero(common < depth)
                at = np.searchsorted(shorter, here)
                self.left[here], self.right[here] = shorter[at - 1], shorter[at]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the patterns with ``symbol`` in front of them."""
        both = self.matrix.follow(np.concatenate([symbol, symbol]), np.concatenate([low, high])) + np.tile(self.shift[symbol], 2)
        return both[:len(low)], both[len(low):]

    def distinct(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All patterns one word longer: their interval's number, the symbol in front, and their own intervals."""
        owner, symbol, low, high = self.matrix.distinct(low, high)
        return owner, symbol, low + self.shift[symbol], high + self.shift[symbol]

    def shrink(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next larger intervals, of patterns cut at their end, and the length of those."""
        border = np.where(self.common[low] >= self.common[high], low, high)
        length = np.maximum(self.common[border], 0)
        top = length == 0
        return np.where(top, 0, self.left[border]), np.where(top, self.size, self.right[border]), length

    def matching_statistics(self, query: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For every place of ``query`` the longest match from there on that the index holds twice.

        Pieces of ``lengths`` words end before ``ends``. All are read backwards, step by step together.
        """
        out = np.zeros(len(query), np.int32)
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        matched = np.zeros(len(ends), np.int64)
        for step in range(1, int(lengths.max(initial=0)) + 1):
            open_ = np.flatnonzero(lengths >= step)
            while len(open_):
                symbol = query[ends[open_] - step].astype(np.int64)
                a, b = self.extend(symbol, low[open_], high[open_])
                found = b - a >= 2
                hit = open_[found]
                low[hit], high[hit] = a[found], b[found]
                matched[hit] += 1
                open_ = open_[~found]
                open_ = open_[matched[open_] > 0]
                low[open_], high[open_], matched[open_] = self.shrink(low[open_], high[open_])
            live = np.flatnonzero(lengths >= step)
            out[ends[live] - step] = matched[live]
        return out
