"""A full-text index over word symbols: find every occurrence of a phrase by backward search.

The index is the Burrows-Wheeler transform of the symbols with wavelet ranks, plus the text
position of every few suffixes. All queries are answered for many phrases at once.
"""

from __future__ import annotations

import numpy as np

SYMBOL_BITS = 12
SAMPLE_EVERY = 16


class RankedBits:
    """Counts the set bits before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 128, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.words), out=self.before[1:])

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order; a suffix that ends first comes first.

    Sorts by five symbols at once, then doubles that length for suffixes that still tie.
    """
    n, depth = len(symbols), 60 // SYMBOL_BITS
    key = np.zeros(n, np.int64)
    padded = np.concatenate([symbols, np.zeros(depth, symbols.dtype)]).astype(np.int64)
    for k in range(depth):
        key = key << SYMBOL_BITS | padded[k:k + n]
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    head = np.ones(n, bool)
    head[1:] = ordered[1:] != ordered[:-1]
    group = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    rank = np.zeros(n + 1, np.int64)
    rank[order] = group + 1
    slots = np.flatnonzero(~(head & np.append(head[1:], True)))
    while len(slots):
        at = order[slots]
        # Of suffixes that end within this depth, the shorter comes first.
        rest = np.where(at + depth < n, rank[np.minimum(at + depth, n)], -at)
        pair = rank[at] * (2 * n + 2) + rest + n
        by = np.argsort(pair, kind="stable")
        at, pair = at[by], pair[by]
        order[slots] = at
        head = np.ones(len(slots), bool)
        head[1:] = pair[1:] != pair[:-1]
        rank[at] = slots[np.maximum.accumulate(np.where(head, np.arange(len(slots)), 0))] + 1
        slots = slots[~(head & np.append(head[1:], True))]
        depth *= 2
    return order


class PhraseIndex:
    """Index of symbols from 1 to 2**SYMBOL_BITS - 1; 0 marks the end and occurs nowhere else."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.uint16)
        order = suffix_order(symbols)
        last = symbols[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << SYMBOL_BITS))])
        sampled = order % SAMPLE_EVERY == 0
        self.sampled, self.positions = RankedBits(sampled), order[sampled]
        self.levels: list[tuple[int, RankedBits, int]] = []
        for shift in range(SYMBOL_BITS - 1, -1, -1):
            bits = (last >> shift & 1).astype(bool)
            zeros = last[~bits]
            self.levels.append((shift, RankedBits(bits), len(zeros)))
            last = np.concatenate([zeros, last[bits]])
        every = np.arange(1 << SYMBOL_BITS)
        self.begin = np.zeros(1 << SYMBOL_BITS, np.int64)
        self.begin = self.rank(every, np.zeros(len(every), np.int64))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before a position of the transform."""
        first = at
        for shift, bits, zeros in self.levels:
            ones = bits.rank(first)
            first = np.where(symbol >> shift & 1, zeros + ones, first - ones)
        return first - self.begin[symbol]

    def step(self, at: np.ndarray) -> np.ndarray:
        """The suffix that is one symbol longer."""
        symbol, first = np.zeros(len(at), np.int64), at
        for _, bits, zeros in self.levels:
            one, ones = bits.get(first), bits.rank(first)
            symbol = symbol << 1 | one
            first = np.where(one, zeros + ones, first - ones)
        return self.smaller[symbol] + first - self.begin[symbol]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence; ``phrases`` is a matrix of equally long phrases."""
        who = np.arange(len(phrases))
        low, high = np.zeros(len(who), np.int64), np.full(len(who), self.smaller[-1])
        for k in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[who, k].astype(np.int64)
            low, high = self.smaller[symbol] + self.rank(symbol, low), self.smaller[symbol] + self.rank(symbol, high)
            some = low < high
            who, low, high = who[some], low[some], high[some]
            if not len(who):
                return who, who
        counts = high - low
        at = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        who, place, steps = np.repeat(who, counts), np.zeros(len(at), np.int64), 0
        waiting = np.arange(len(at))
        while len(waiting):
            done = self.sampled.get(at)
            place[waiting[done]] = self.positions[self.sampled.rank(at[done])] + steps
            waiting, at, steps = waiting[~done], self.step(at[~done]), steps + 1
        return who, place
