"""FM-index over the words of a run of texts: counts and places of phrases without reading the texts again."""

from __future__ import annotations

import numpy as np

SAMPLED_EVERY = 8


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Where each suffix begins, in order. Zeros end texts: each differs from all others, so no comparison passes one."""
    ends = symbols == 0
    rank = symbols.astype(np.int64) + np.count_nonzero(ends) - 1
    rank[ends] = np.arange(np.count_nonzero(ends))
    bits = max(1, int(rank.max(initial=0)).bit_length())
    depth = min(max(1, 62 // bits), len(rank))
    key = np.zeros(len(rank), dtype=np.int64)
    for ahead in range(depth):
        key <<= bits
        key[:len(rank) - ahead] |= rank[ahead:]
    order = np.argsort(key)
    slots, key = np.arange(len(order)), key[order]
    while True:
        # ``slots`` hold suffixes that were equal so far, ``key`` what now tells them apart.
        new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.empty(0, bool)
        rank[order[slots]] = slots[np.flatnonzero(new)][np.cumsum(new) - 1]
        tied = ~(new & np.concatenate([new[1:], [True]])) if len(new) else new
        slots = slots[tied]
        if not len(slots):
            return order
        at = order[slots]
        key = rank[at] << 32 | rank[at + depth]
        by_key = np.argsort(key)
        order[slots], key = at[by_key], key[by_key]
        depth *= 2


class WaveletRanks:
    """How often each symbol occurs before any place of a sequence, from one row of bits per binary digit."""

    def __init__(self, values: np.ndarray, n_symbols: int):
        self.levels = []
        for digit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (values >> digit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, dtype=np.uint64)
            packed.view(np.uint8)[:(len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((digit, packed, before, len(ones) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])
        self.first = np.zeros(n_symbols, dtype=np.int64)
        self.first = self.rank(np.arange(n_symbols), self.first)

    def _step(self, level: tuple, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ones before each place, and the bits there."""
        _, packed, before, _ = level
        word, bit = packed[at >> 6], (at & 63).astype(np.uint64)
        return before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1))), word >> bit & np.uint64(1)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each place."""
        first = self.first[symbol]
        for level in self.levels:
            ones, _ = self._step(level, at)
            at = np.where(symbol >> level[0] & 1, level[3] + ones, at - ones)
        return at - first

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place, and its occurrences before it."""
        symbol = np.zeros(len(at), dtype=np.int64)
        for level in self.levels:
            ones, bit = self._step(level, at)
            symbol = symbol << 1 | bit.astype(np.int64)
            at = np.where(bit == 1, level[3] + ones, at - ones)
        return symbol, at - self.first[symbol]


class FMIndex:
    """``symbols`` are words as numbers from 1, each text ended by a zero; the last symbol is a zero."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = sorted_suffixes(symbols)
        self.ranks = WaveletRanks(symbols[order - 1], n_symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        # Text starts are always sampled: zeros aren't told apart here, so no walk may cross one.
        sampled = (order % SAMPLED_EVERY == 0) | (symbols[order - 1] == 0)
        self.sampled_rows, self.sampled_places = np.flatnonzero(sampled), order[sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that begin with each phrase; rows of ``phrases`` end alike and have zeros before them."""
        first = np.zeros(len(phrases), dtype=np.int64)
        end = np.full(len(phrases), self.before[-1])
        for column in reversed(range(phrases.shape[1])):
            alive = np.flatnonzero((phrases[:, column] > 0) & (first < end))
            symbol = phrases[alive, column]
            first[alive] = self.before[symbol] + self.ranks.rank(symbol, first[alive])
            end[alive] = self.before[symbol] + self.ranks.rank(symbol, end[alive])
        return first, end

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffix of each row begins: back word by word to a sampled one."""
        places, steps, waiting = np.empty(len(rows), dtype=np.int64), 0, np.arange(len(rows))
        while len(waiting):
            near = np.searchsorted(self.sampled_rows, rows)
            known = near < len(self.sampled_rows)
            known[known] = self.sampled_rows[near[known]] == rows[known]
            places[waiting[known]] = self.sampled_places[near[known]] + steps
            waiting, rows, steps = waiting[~known], rows[~known], steps + 1
            if len(rows):
                symbol, earlier = self.ranks.access(rows)
                rows = self.before[symbol] + earlier
        return places
