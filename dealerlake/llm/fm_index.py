"""A compressed full-text index (FM-index) for word sequences: backward search over a wavelet tree."""

from __future__ import annotations

import numpy as np

LEVELS = 4  # words are folded into 16 symbols; 50 of them still tell any two unrelated passages apart
DEPTH = 64  # symbols that suffixes are sorted by: the longest pattern


class BitVector:
    """Bits packed into 64-bit words, with the ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.pad(bits, (0, -len(bits) % 64 + 64)), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, i: np.ndarray) -> np.ndarray:
        """The ones among the first ``i`` bits, for each i."""
        word = i >> 6
        low = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class WaveletTree:
    """Counts a symbol in any prefix of a sequence with one bit look-up a level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in reversed(range(LEVELS)):
            bits = (symbols >> level & 1).astype(bool)
            self.levels.append((level, BitVector(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        every = np.arange(1 << LEVELS)
        self.start = self._place(every, np.zeros_like(every))

    def _place(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        for level, bits, zeros in self.levels:
            ones = bits.ones(i)
            i = np.where(symbol >> level & 1, zeros + ones, i - ones)
        return i

    def count(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often ``symbol`` is among the first ``i`` entries, for each pair."""
        return self._place(symbol, i) - self.start[symbol]


class FMIndex:
    """Finds where patterns of at most ``DEPTH`` symbols occur in a text of symbols, taken as a ring."""

    def __init__(self, text: np.ndarray):
        ring = np.resize(text, len(text) + DEPTH).astype(np.uint64)
        packed, width = ring, 1
        while width < 16:  # 16 symbols in one number
            packed = (packed[:-width] << np.uint64(LEVELS * width)) | packed[width:]
            width *= 2
        keys = [packed[at : at + len(text)] for at in range(0, DEPTH - 15, 16)]
        order = np.lexsort(keys[::-1])
        self.size = len(text)
        self.tree = WaveletTree(text[order - 1].astype(np.int64))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << LEVELS))])

    def matches(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of the patterns ``text[start:start + length]``.

        Returns for each the number of symbols matched from its end while it occurred at least twice, and
        the first of the sorted suffixes that begin with them: equal for equal patterns.
        """
        matched, at = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        active, low, high = np.arange(len(starts)), np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        for step in range(1, length + 1):
            symbol = text[starts[active] + length - step].astype(np.int64)
            place = self.first[symbol][None] + self.tree.count(np.stack([symbol, symbol]), np.stack([low, high]))
            several = place[1] - place[0] > 1
            active, low, high = active[several], place[0][several], place[1][several]
            matched[active], at[active] = step, low
        return matched, at
