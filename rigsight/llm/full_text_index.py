"""A compressed full-text index (FM-index) over sequences of word ids.

The transformed text is kept as a wavelet matrix of packed bits, so an index of n words
over s distinct words takes about n log2(s) bits.  Backward search finds the rows of the
suffix order that begin with a run of words; many searches advance together.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.r_[bits, np.zeros(64 - len(bits) % 64, dtype=bool)], bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]].astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FullTextIndex:
    """Index of ``text``, an array of ids from 0 on; id 0 ends each passage, the last too, and is never searched.

    ``length`` is the number of words that every search matches.
    """

    def __init__(self, text: np.ndarray, length: int):
        self.text, self.length, n = text, length, len(text)
        # sort suffixes by their first words, twice as many in each round
        ranks, reach = [text.astype(np.int64)], 1
        while reach < length + 1:
            after = np.r_[ranks[-1][reach:], np.zeros(min(reach, n), dtype=np.int64)][:n]
            ranks.append(np.unique(ranks[-1] * (n + int(text.max()) + 2) + after, return_inverse=True)[1])
            reach *= 2
        self.rows = np.argsort(ranks[-1], kind="stable")
        # rows that agree in one word less than a search matches lie between two edges
        same, place, rest = np.ones(n - 1, dtype=bool), 0, length - 1
        for power in range(len(ranks) - 1, -1, -1):
            if rest >> power & 1:
                part = np.r_[ranks[power], np.zeros(length, dtype=np.int64)][self.rows + place]
                same &= part[1:] == part[:-1]
                place += 1 << power
        starts = np.r_[0, np.flatnonzero(~same) + 1]
        group = np.zeros(n, dtype=np.int64)
        group[starts[1:]] = 1
        group = np.cumsum(group)
        self.group_low, self.group_high = starts[group], np.r_[starts[1:], n][group]

        symbols = text[self.rows - 1]
        self.first = np.r_[0, np.cumsum(np.bincount(text))]
        self.levels: list[tuple[int, int, _Bits]] = []
        for bit in range(max(1, int(text.max()).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, int((~ones).sum()), _Bits(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(int(text.max()) + 1)
        self.base = self._descend(every, np.zeros_like(every))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def _extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that begin with the symbol and go on as the rows from low to high do."""
        both = np.concatenate([symbols, symbols])
        found = self._descend(both, np.concatenate([low, high])) + self.first[both] - self.base[both]
        return found[: len(low)], found[len(low) :]

    def matches(self, text: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows (low, high) that match each window of streamed passages.

        Passage i has ``counts[i]`` windows, the first at ``starts[i]`` of ``text``.  Its last window is
        searched word by word.  Each earlier one drops its last word and takes up one more in front.
        Windows without a match have low = high.  Results come passage by passage, in text order.
        """
        ends = np.cumsum(counts)
        lows, highs = np.zeros(ends[-1], dtype=np.int64), np.zeros(ends[-1], dtype=np.int64)
        low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), len(self.text))
        last = starts + counts - 1
        for word in range(self.length - 1, -1, -1):
            low, high = self._extend(text[last + word], low, high)
        live = np.arange(len(starts))
        for back in range(int(counts.max())):
            live = live[counts[live] > back]
            if back:
                row = np.minimum(low[live], len(self.text) - 1)
                found = high[live] > low[live]
                lost = live[~found]
                low[live], high[live] = self._extend(text[last[live] - back], self.group_low[row], self.group_high[row])
                if len(lost):  # without a match there is nothing to go on from
                    a, b = np.zeros(len(lost), dtype=np.int64), np.full(len(lost), len(self.text))
                    for word in range(self.length - 1, -1, -1):
                        a, b = self._extend(text[last[lost] - back + word], a, b)
                    low[lost], high[lost] = a, b
            lows[ends[live] - 1 - back], highs[ends[live] - 1 - back] = low[live], high[live]
        return lows, highs
