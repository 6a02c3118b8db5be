"""A compressed full-text index over sequences of numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """A sequence as one packed bit array for each bit of its symbols.

    It answers how often a symbol occurs before a place, for arrays of symbols and places.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.words, self.before, self.zeros = bits, [], [], []
        for level in range(bits - 1, -1, -1):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.zeros(len(symbols) // 64 + 1, np.uint64)
            raw = np.packbits(ones, bitorder="little")
            packed.view(np.uint8)[: len(raw)] = raw
            self.words.append(packed)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(len(symbols) - int(ones.sum()))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the symbols' run begins in the last level, plus how many of them come before the places."""
        for i, (words, before, zeros) in enumerate(zip(self.words, self.before, self.zeros, strict=True)):
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & below)
            at = np.where(symbols >> (self.bits - 1 - i) & 1, zeros + ones, at - ones)
        return at


class FmIndex:
    """Counts patterns of up to depth symbols in a text of positive numbers."""

    def __init__(self, text: np.ndarray, depth: int):
        symbols = int(text.max(initial=0)) + 1
        order = _suffix_order(text, depth)
        self.size = len(text)
        self.tree = WaveletMatrix(text[order - 1], max(1, symbols.bit_length()))
        every = np.arange(symbols)
        counts = np.bincount(text, minlength=symbols)
        self.shift = np.cumsum(counts) - counts - self.tree.place(every, np.zeros(symbols, np.int64))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that begin with the symbols followed by what the given ranges begin with."""
        shift = self.shift[symbols]
        both = self.tree.place(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        return shift + both[: len(low)], shift + both[len(low) :]


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of a text in order of their first depth symbols at least; the text goes round."""
    ranks, reach = text.astype(np.int64), 1
    while True:
        keys = ranks << 32 | np.roll(ranks, -reach)
        order = np.argsort(keys, kind="stable")
        ranks[order] = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        reach *= 2
        if reach >= depth or ranks[order[-1]] == len(text) - 1:
            return order


def repeated_windows(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Marks where windows begin that the text holds at least twice, within the given ranges.

    No range may hold a symbol that also separates ranges. Ranges are searched side by side,
    each from left to right. A window is read backwards from its end for as long as what was
    read occurs twice. If that stops early, no window with the part read so far can be
    repeated, so the next one begins right after the place where it stopped.
    """
    marks = np.zeros(len(text) + 1, np.int64)
    if not len(starts):
        return marks[:-1] > 0
    index = FmIndex(text, int((ends - starts).max()))
    # First each range as a whole: all of it, or a part at its end, is often repeated.
    found = _read_back(index, text, starts, ends)
    whole = ends - found >= window
    np.add.at(marks, found[whole], 1)
    np.add.at(marks, ends[whole] - window + 1, -1)
    # Windows that begin before the part found and end with the range are not repeated.
    at, last = starts.copy(), np.minimum(found - 1, ends - window - 1)
    while True:
        open_ = at <= last
        at, last = at[open_], last[open_]
        if not len(at):
            return np.cumsum(marks)[:-1] > 0
        found = _read_back(index, text, at, at + window)
        hit = found == at
        np.add.at(marks, at[hit], 1)
        np.add.at(marks, at[hit] + 1, -1)
        at = np.where(hit, at + 1, found)


def _read_back(index: FmIndex, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each range, where the longest part at its end begins that the text holds twice."""
    begin = ends.copy()
    open_ = np.arange(len(starts))
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), index.size)
    while len(open_):
        low, high = index.extend(text[begin[open_] - 1], low, high)
        twice = high - low >= 2
        open_, low, high = open_[twice], low[twice], high[twice]
        begin[open_] -= 1
        more = begin[open_] > starts[open_]
        open_, low, high = open_[more], low[more], high[more]
    return begin
