"""Words of whole texts inside tasks: where they stand, their hashes, and what an encoder makes of each."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from obsflow.llm.texts import LOWER, WORDS_AND_MARKS, mix

#: Weights of a word's bytes: those within a block of this many bytes, and those of its blocks.
BLOCK = 4096
WITHIN = mix(np.arange(1, BLOCK + 1, dtype=np.uint64)) | np.uint64(1)


def word_spans(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: a longest run of bytes whose class isn't 0, within one row."""
    if not len(data):
        return (np.empty(0, np.int64),) * 3
    inside = classes[data] > 0
    edge = np.empty(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    real = inside[edges[:-1]]
    start, end = edges[:-1][real], edges[1:][real]
    return start, end, np.searchsorted(offsets, start, side="right") - 1


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each non-empty span; spans are in order and don't overlap."""
    if not len(start):
        return np.empty(0, np.uint64)
    length = end - start
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    value = data[place + np.repeat(start, length)].astype(np.uint64) + np.uint64(1)
    value *= WITHIN[place % BLOCK]
    if length.max() > BLOCK:
        value *= mix((place // BLOCK).astype(np.uint64) + np.uint64(BLOCK)) | np.uint64(1)
    return mix(np.add.reduceat(value, np.cumsum(length) - length) + length.astype(np.uint64))


def take(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` that begin at ``start``, one after the other."""
    ends = np.cumsum(length)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)]


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every term: a longest run of digits, letters and non-ASCII characters, A to Z in lower case."""
    start, end, row = word_spans(data, offsets, WORDS_AND_MARKS == 1)
    return word_hashes(LOWER[data], start, end), row


class Ragged:
    """Rows of different lengths in one flat array."""

    def __init__(self, kind):
        self.flat, self.ends = np.empty(0, kind), np.zeros(1, np.int64)

    def add(self, flat: np.ndarray, length: np.ndarray) -> None:
        self.flat = np.concatenate([self.flat, flat.astype(self.flat.dtype, copy=False)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(length)])

    def keep(self, rows: int) -> None:
        """Forget all but the first rows."""
        self.ends = self.ends[:rows + 1]
        self.flat = self.flat[:self.ends[-1]]

    def length(self, rows: np.ndarray) -> np.ndarray:
        return self.ends[rows + 1] - self.ends[rows]

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The given rows, one after the other."""
        return take(self.flat, self.ends[rows], self.length(rows))


class WordTable:
    """What an encoder makes of each distinct word, kept for the texts that follow.

    ``encode`` takes words and returns, for each kind in ``kinds``, a flat array and each word's length in it.
    Words are found by hash and then compared byte by byte. Words of more than ``longest`` bytes are encoded
    each time, and the table is emptied when it holds ``limit`` words, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[tuple[np.ndarray, np.ndarray]]], kinds: Sequence,
                 limit: int = 1_000_000, longest: int = 64):
        self.encode, self.kinds, self.limit, self.longest = encode, kinds, limit, longest
        self.clear()

    def clear(self) -> None:
        self.kept = 0
        self.keys, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.words, self.columns = Ragged(np.uint8), [Ragged(kind) for kind in self.kinds]

    def add(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Encode words and return their row numbers."""
        first = len(self.words.ends) - 1
        if len(start):
            text = data.tobytes()
            found = self.encode([text[a:b].decode() for a, b in zip(start.tolist(), end.tolist())])
            self.words.add(take(data, start, end - start), end - start)
            for column, (flat, length) in zip(self.columns, found, strict=True):
                column.add(flat, length)
        return first + np.arange(len(start))

    def rows(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The row of every word in ``columns``; valid until the next call."""
        if self.kept > self.limit:
            self.clear()
        for column in (self.words, *self.columns):
            column.keep(self.kept)
        distinct, first, back = np.unique(word_hashes(data, start, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, distinct)
        number = np.full(len(distinct), -1)
        inside = place < len(self.keys)
        known = np.flatnonzero(inside)[self.keys[place[inside]] == distinct[inside]]
        number[known] = self.numbers[place[known]]
        short = end[first] - start[first] <= self.longest
        new = np.flatnonzero((number < 0) & short)
        number[new] = self.add(data, start[first[new]], end[first[new]])
        self.kept += len(new)
        self.keys = np.insert(self.keys, place[new], distinct[new])
        self.numbers = np.insert(self.numbers, place[new], number[new])
        long = np.flatnonzero(~short)
        number[long] = self.add(data, start[first[long]], end[first[long]])
        rows = number[back]
        other = self.differing(rows, data, start, end)
        rows[other] = self.add(data, start[other], end[other])
        return rows

    def differing(self, rows: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Those words that are not the ones in their rows, though their hashes agree."""
        length = end - start
        other = self.words.length(rows) != length
        same = np.flatnonzero(~other)
        if len(same):
            unequal = self.words.take(rows[same]) != take(data, start[same], length[same])
            if unequal.any():
                other[same] = np.logical_or.reduceat(unequal, np.cumsum(length[same]) - length[same])
        return np.flatnonzero(other)
