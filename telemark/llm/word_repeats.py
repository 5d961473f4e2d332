"""Repeated word sequences, found by backward search in compressed FM-indexes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from telemark.llm.passages import Kind, with_repeats
from telemark.llm.suffix_arrays import suffix_ranks

#: Words that a repeated sequence has at least.
LEAST_WORDS = 20
GRAM_WORDS = 5


class WaveletMatrix:
    """Counts of a symbol before a position, in one bit a level and symbol plus 1/8 for counts."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels = []
        for bit in reversed(range(self.bits)):
            one = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.append(one, np.zeros(-len(one) % 64 + 64, bool)), bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int32) - np.bitwise_count(packed)
            self.levels.append((bit, packed, before.astype(np.int32), len(one) - int(one.sum())))
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def follow(self, symbols: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where places lead to, level by level; differences between places count symbols."""
        for bit, packed, before, zeros in self.levels:
            word = place >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)))
            place = np.where(symbols >> bit & 1, zeros + ones, place - ones)
        return place


class FmIndex:
    """Finds where a pattern occurs, from its last word to its first."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.place, _ = suffix_ranks(symbols, 1, depth + 1)
        self.matrix = WaveletMatrix(symbols[self.place - 1])
        every = np.arange(int(symbols.max(initial=0)) + 2)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=len(every) - 1))])
        # Both the start of a symbol's suffixes and its place in the matrix are fixed.
        self.shift = smaller[: len(every)] - self.matrix.follow(every, np.zeros(len(every), np.int64))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes that start with a symbol followed by what ``low`` to ``high`` start with."""
        return self.matrix.follow(symbols, low) + self.shift[symbols], self.matrix.follow(symbols, high) + self.shift[symbols]


def matching_windows(symbols: np.ndarray, start: np.ndarray, length: int) -> tuple[FmIndex, np.ndarray, np.ndarray, np.ndarray]:
    """Stream windows through an index of all symbols; gives those that match more than once.

    A window's matching statistic grows word by word to the left; a window whose match
    is down to itself is dropped on the way. Gives the index, the windows that reached
    ``length``, and the interval of suffixes of each.
    """
    index = FmIndex(symbols, length)
    low, high = np.zeros(len(start), np.int64), np.full(len(start), len(symbols))
    for step in reversed(range(length)):
        low, high = index.extend(symbols[start + step], low, high)
        shared = high - low > 1
        start, low, high = start[shared], low[shared], high[shared]
    return index, start, low, high


def _repeats_earlier(codes: np.ndarray, offsets: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which windows also occur at an earlier position."""
    _, symbols = np.unique(codes, return_inverse=True)
    # A 0 after each passage keeps matches inside it.
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    text = np.zeros(len(codes) + len(offsets), np.int64)
    moved = np.arange(len(codes)) + owner
    text[moved] = symbols + 1
    index, start, low, high = matching_windows(text, moved[valid], LEAST_WORDS)
    again = np.zeros(len(text), bool)
    if len(start):
        low, at = np.unique(low, return_index=True)
        edges = np.column_stack([low, high[at]]).ravel()
        first = np.minimum.reduceat(np.append(index.place, 0), edges)[::2]
        again[start] = True
        again[first] = False
    return again[moved]


def repeated_words(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", out_col: str = "repeats") -> DataFrame:
    """Add the word ranges of each text that repeat an earlier sequence of 20 words or more.

    Words are what white space separates, unchanged. A range is covered by sequences that
    also start earlier, in a document of smaller id or before in the same one. Rows with a
    null id come first; a null text has no words.
    """
    return with_repeats(docs, Kind(True, LEAST_WORDS, GRAM_WORDS), _repeats_earlier, id_col=id_col, text_col=text_col, out_col=out_col)
