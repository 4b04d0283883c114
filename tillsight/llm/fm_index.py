"""A compressed full-text index over integer symbols, for patterns up to a fixed length."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts how often a symbol occurs in front parts of a sequence, for many queries at once.

    Each level keeps one bit per symbol, packed, and a running count for every 64 of them.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        self.height = max(1, int(symbols.max(initial=0)).bit_length())
        for level in reversed(range(self.height)):
            ones = ((symbols >> level) & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[: len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words).astype(np.int64))])
            self.levels.append((words, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end."""
        starts = np.zeros_like(ends)
        for level, (words, before, zeros) in zip(reversed(range(self.height)), self.levels):
            bit = ((symbols >> level) & 1).astype(bool)
            ones = [before[x >> 6] + np.bitwise_count(words[x >> 6] & ((np.uint64(1) << (x & 63).astype(np.uint64)) - np.uint64(1))) for x in (starts, ends)]
            starts, ends = (np.where(bit, zeros + n, x - n) for x, n in zip((starts, ends), ones))
        return ends - starts


def _order(symbols: np.ndarray, length: int) -> np.ndarray:
    """Places of the sequence in order of the length symbols from each on, by doubling."""
    n, known = len(symbols), 1
    rank = symbols.astype(np.int64)
    while known < length:
        step = min(known, length - known)
        then = np.zeros(n, np.int64)
        then[: n - step] = rank[step:]
        key = rank * (int(rank.max()) + 1) + then
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        known += step
    return np.argsort(rank, kind="stable")


class FMIndex:
    """Backward search over texts of positive symbols, each with a weight.

    The texts are sorted by ``length`` symbols from each place on, which is as long as a pattern gets.
    """

    def __init__(self, texts: np.ndarray, bounds: np.ndarray, weights: np.ndarray, length: int):
        """texts: all symbols, one text after the other; bounds: where each begins, and the end."""
        sizes = np.diff(bounds)
        self.length = length
        self.start = bounds[:-1] + np.arange(len(sizes))  # a 0 ends each text
        self.end = self.start + sizes
        self.symbols = np.zeros(len(texts) + len(sizes), np.int64)
        self.symbols[np.arange(len(texts)) + np.repeat(np.arange(len(sizes)), sizes)] = texts
        order = _order(self.symbols, length)
        self.before = WaveletTree(self.symbols[order - 1])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.symbols))])
        self.total = np.concatenate([[0], np.cumsum(np.repeat(weights, sizes + 1)[order])])
        # how many symbols each place in order shares with the one before
        shared, same = np.zeros(len(order), np.int64), np.ones(len(order), bool)
        padded = np.concatenate([self.symbols, np.zeros(length, np.int64)])
        for i in range(length):
            column = padded[order + i]
            same[1:] &= column[1:] == column[:-1]
            shared += same
        rows = np.arange(len(order), dtype=np.int32)
        self.low = np.stack([np.maximum.accumulate(np.where(shared < d, rows, 0)) for d in range(length)])
        ends = np.append(shared[1:], -1)
        last = np.int32(len(order))
        self.high = np.stack([np.minimum.accumulate(np.where(ends < d, rows + 1, last)[::-1])[::-1] for d in range(length)])

    def repeated(self, least: int = 2) -> np.ndarray:
        """For each place of the texts, whether the ``length`` symbols from there on weigh ``least`` or more in all texts.

        Computes matching statistics: each text is read from its end, keeping the longest repeated pattern
        from the current place on. If it can't be extended to the left, it is shortened on the right.
        """
        found = np.zeros(len(self.symbols), bool)
        at = self.end - 1
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.symbols))
        size = np.zeros(len(at), np.int64)
        busy = np.flatnonzero(at >= self.start)
        while len(busy):
            c, lo, hi, n = self.symbols[at[busy]], low[busy], high[busy], size[busy]
            both = self.before.rank(np.concatenate([c, c]), np.concatenate([lo, hi]))
            new_lo, new_hi = self.first[c] + both[: len(c)], self.first[c] + both[len(c) :]
            longer = (n < self.length) & (self.total[new_hi] - self.total[new_lo] >= least)
            go = busy[longer]
            low[go], high[go], size[go] = new_lo[longer], new_hi[longer], n[longer] + 1
            found[at[go]] = size[go] == self.length
            at[go] -= 1
            stuck = busy[~longer]
            at[stuck[size[stuck] == 0]] -= 1
            cut = stuck[size[stuck] > 0]
            size[cut] -= 1
            row = low[cut]
            low[cut], high[cut] = self.low[size[cut], row], self.high[size[cut], row]
            busy = busy[at[busy] >= self.start[busy]]
        keep = np.ones(len(found), bool)
        keep[self.end] = False
        return found[keep]
