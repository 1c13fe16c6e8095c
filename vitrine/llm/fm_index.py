"""A compressed full-text index over word codes: Burrows-Wheeler transform in a wavelet matrix.

Suffixes are ordered by their first ``WINDOW`` words, which is all that a search
for passages of that length needs.
"""

from __future__ import annotations

import numpy as np

WINDOW = 50


class BitRank:
    """A packed bit array that counts the ones before a position."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FmIndex:
    """Backward search over ``text``, an array of codes in which 0 ends each passage."""

    def __init__(self, text: np.ndarray) -> None:
        n = len(text)
        ranks = {1: text}
        for width, parts in ((3, (0, 1, 2)), (9, (0, 3, 6)), (27, (0, 9, 18))):
            ranks[width] = np.unique(self._combined(ranks[width // 3], parts), return_inverse=True)[1]
        whole = self._combined(ranks[27], (0, WINDOW - 27))
        self.order = np.argsort(whole, kind="stable")
        self.full = self._bounds(whole)
        self.shorter = self._bounds(self._combined(ranks[27], (0, WINDOW - 28)))
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.levels: list[tuple[BitRank, int]] = []
        left = text[self.order - 1]
        for bit in reversed(range(max(1, int(text.max(initial=0)).bit_length()))):
            ones = (left >> bit & 1).astype(bool)
            self.levels.append((BitRank(ones), n - int(ones.sum())))
            left = np.concatenate((left[~ones], left[ones]))

    @staticmethod
    def _combined(ranks: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
        """One number that orders positions by the ranks at several offsets from them."""
        base, out, bound = int(ranks.max(initial=0)) + 1, np.zeros(len(ranks), np.int64), 1
        for offset in offsets:
            if bound * base >= 1 << 63:  # ranks of what is combined so far are smaller
                out = np.unique(out, return_inverse=True)[1]
                bound = int(out.max(initial=0)) + 1
            out *= base
            out[:len(ranks) - offset] += ranks[offset:]
            bound *= base
        return out

    def _bounds(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place in the order, the first and last (exclusive) place of equal rank."""
        sorted_ranks = ranks[self.order]
        starts = np.flatnonzero(np.concatenate(([True], sorted_ranks[1:] != sorted_ranks[:-1])))
        ends = np.append(starts[1:], len(ranks))
        return np.repeat(starts, ends - starts), np.repeat(ends, ends - starts)

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands left of the suffixes before place ``at``."""
        start = np.zeros_like(at)
        for depth, (bits, zeros) in enumerate(self.levels):
            one = (symbol >> (len(self.levels) - 1 - depth) & 1).astype(bool)
            ones_at, ones_start = bits.ones(at), bits.ones(start)
            at = np.where(one, zeros + ones_at, at - ones_at)
            start = np.where(one, zeros + ones_start, start - ones_start)
        return at - start

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of suffixes that start with ``symbol`` and go on like those in [low, high)."""
        count = self._rank(np.concatenate((symbol, symbol)), np.concatenate((low, high)))
        return self.smaller[symbol] + count[:len(low)], self.smaller[symbol] + count[len(low):]

    def earliest(self, begin: np.ndarray, length: np.ndarray, text: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The least ``owner`` among all occurrences of each window of the passages streamed.

        Passages are ranges of ``text``, read from their last word to their first.
        Once ``WINDOW`` words match, the last is given up before the next is added.
        The result has a value at each window's first word; others are -1. A
        window that the index lacks stays -1 too.
        """
        least = np.minimum.reduceat(owner[self.order], np.unique(self.full[0]))
        group = np.cumsum(np.concatenate(([0], self.full[0][1:] != self.full[0][:-1])))
        found = np.full(len(text), -1, np.int64)
        low, high = np.zeros(len(begin), np.int64), np.full(len(begin), len(text))
        matched = np.zeros(len(begin), np.int64)
        for step in range(1, int(length.max(initial=0)) + 1):
            live = np.flatnonzero(length >= step)
            at = begin[live] + length[live] - step
            a, b, m = low[live], high[live], matched[live]
            long = m == WINDOW
            a, b = np.where(long, self.shorter[0][a], a), np.where(long, self.shorter[1][a], b)
            a, b = self.extend(a, b, text[at])
            lost = a >= b
            m = np.where(lost, 0, np.minimum(m + 1, WINDOW))
            a, b = np.where(lost, 0, a), np.where(lost, len(text), b)
            low[live], high[live], matched[live] = a, b, m
            full = m == WINDOW
            found[at[full]] = least[group[a[full]]]
        return found
