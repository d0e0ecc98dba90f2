"""Passages of given texts found in a corpus through a positional inverted index.

Tasks write the postings of their own documents: for each term the positions at which it stands. A search looks up
the terms of every passage, starts at the positions of the rarest one, and intersects them with
those of the next rarest, each list moved back by the term's place in the passage, until all terms agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.files import open_file, pack_arrays, unpack_arrays, write_file
from obsflow.llm.queries import read_queries, write_queries
from obsflow.llm.texts import slices, text_bytes
from obsflow.llm.words import term_hashes

SEGMENT_BYTES, FILE_BYTES = 2 << 20, 64 << 20
#: Free positions between documents, so that no passage runs over an end; the slop is at most half of them.
GAP = 64
#: Positions that are intersected at a time.
AT_ONCE = 1_000_000
RESULT = ("doc_id long, n_words long, n_hit long, items array<string>, n_near long, near_items array<string>")


def write_positions(docs: DataFrame, folder: str) -> None:
    """Index ``docs`` (doc_id, text). ``folder/files`` lists the files, each with the segments of whole documents."""

    def segment(batch: pa.RecordBatch) -> bytes:
        terms, row = term_hashes(*text_bytes(batch.column("text")))
        order = np.argsort(terms, kind="stable")
        new = np.ones(len(terms), bool)
        new[1:] = terms[order[1:]] != terms[order[:-1]]
        first = np.flatnonzero(new)
        position = (np.arange(len(terms)) + GAP * row).astype("<u4")[order]
        ids = batch.column("doc_id").to_pylist()
        # Differences of positions are small numbers, which compress well.
        return pack_arrays(np.array([i or 0 for i in ids], "<i8"), np.array([i is None for i in ids]),
                           np.bincount(row, minlength=len(ids)).astype("<i8"), terms[order[first]].astype("<u8"),
                           np.diff(first, append=len(terms)).astype("<u4"), np.diff(position, prepend=np.uint32(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in slices(batches, "text", SEGMENT_BYTES):
            frame = segment(batch)
            parts += [len(frame).to_bytes(8, "little"), frame]
            size += len(frame)
            if size > FILE_BYTES:
                yield pa.RecordBatch.from_pydict({"file": [write_file(folder, ".positions", parts)]})
                parts, size = [], 0
        if parts:
            yield pa.RecordBatch.from_pydict({"file": [write_file(folder, ".positions", parts)]})

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "file string").write.parquet(f"{folder}/files")


@lru_cache(maxsize=2)
def passages(address: str, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of one block of texts, and each passage's text number, first term and length."""
    _, data, offsets = read_queries(address)
    terms, row = term_hashes(data, offsets)
    counts = np.bincount(row, minlength=len(offsets) - 1)
    windows = np.where(counts, np.maximum(counts - window, 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), windows)
    within = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    return terms, text, (np.cumsum(counts) - counts)[text] + within, np.minimum(counts, window)[text]


class Postings:
    """One segment of the index."""

    def __init__(self, data: bytes):
        ids, missing, self.words, self.terms, self.counts, steps = unpack_arrays(data, "<i8", "?", "<i8", "<u8", "<u4", "<u4")
        self.ids = pa.array(ids, mask=missing)
        self.position = np.cumsum(steps, dtype=np.uint32)
        self.first = np.cumsum(self.counts, dtype=np.int64) - self.counts
        # All postings in one sorted list: the term's number above the position.
        self.keys = np.repeat(np.arange(len(self.terms)) << 32, self.counts) + self.position
        self.starts = np.cumsum(self.words) - self.words + GAP * np.arange(len(ids))
        self.end = int(self.starts[-1] + self.words[-1]) + GAP

    def find(self, terms: np.ndarray, start: np.ndarray, size: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Numbers of passages found, their positions, and whether every term stands exactly in its place."""
        if not len(self.terms):
            return
        number = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        count = np.where(self.terms[number] == terms, self.counts[number], 0)
        for length in np.unique(size).tolist():
            which = np.flatnonzero(size == length)
            held = count[start[which, None] + np.arange(length)]
            which, held = which[held.all(1)], held[held.all(1)]
            order = np.argsort(held, 1, kind="stable")  # the rarest term first
            rarest = held[np.arange(len(which)), order[:, 0]].astype(np.int64)
            group = np.cumsum(rarest) // AT_ONCE
            for part in np.split(np.arange(len(which)), np.flatnonzero(np.diff(group)) + 1):
                if len(part):
                    yield from self.intersect(number, start[which[part]], order[part], rarest[part], which[part], slop)

    def intersect(self, number: np.ndarray, start: np.ndarray, order: np.ndarray, rarest: np.ndarray,
                  which: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        anchor = self.first[number[start + order[:, 0]]]
        passage = np.repeat(np.arange(len(which)), rarest)
        posting = np.arange(len(passage)) - np.repeat(np.cumsum(rarest) - rarest - anchor, rarest)
        for shift in range(-slop, slop + 1):
            own, at = passage, self.position[posting].astype(np.int64) - order[passage, 0] + shift
            apart = np.full(len(own), abs(shift))
            for place in order.T[1:]:
                wanted = (number[start[own] + place[own]] << 32) + at + place[own]
                after = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                distance = np.minimum(np.abs(self.keys[after] - wanted), np.abs(wanted - self.keys[np.maximum(after - 1, 0)]))
                near = distance <= slop
                own, at, apart = own[near], at[near], np.maximum(apart, distance)[near]
            yield which[own], at, apart == 0


def find_passages(spark: SparkSession, docs: DataFrame, texts: DataFrame, folder: str, window: int = 10,
                  slop: int = 0) -> DataFrame:
    """Find each run of ``window`` words of ``texts`` (item_id, text) in ``docs`` (doc_id, text); columns: ``RESULT``.

    A text of fewer words is one passage. ``n_hit`` counts the words of a document inside any exact match and
    ``items`` lists the item_ids found, in order of their text. ``n_near`` and ``near_items`` say the same of proximity matches,
    in which each word stands at most ``slop`` words from its place; exact ones are among them.
    ``folder`` is a new shared folder that keeps the index. Null texts have no words, a null item_id is listed
    as an empty string, texts that share an item_id are one item, rows that repeat a doc_id are searched each, other
    columns are ignored, and an empty table gives no rows.
    """
    if not 0 <= slop <= GAP // 2:
        raise ValueError(f"slop must be between 0 and {GAP // 2}")
    blocks = write_queries(texts, folder)

    def search(postings: Postings) -> pa.RecordBatch:
        n = len(postings.ids)
        cover = np.zeros((2, postings.end + 2 * window + 1), np.int64)
        items: list[list[set[str]]] = [[set() for _ in range(n)] for _ in range(2)]
        for block in blocks:
            ids = read_queries(block)[0]
            terms, text, start, size = passages(block, window)
            for which, at, exact in postings.find(terms, start, size, slop):
                doc = np.searchsorted(postings.starts - GAP // 2, at, side="right") - 1
                for kind, chosen in enumerate((exact, slice(None))):
                    first = np.maximum(at[chosen], 0)
                    np.add.at(cover[kind], first, 1)
                    np.add.at(cover[kind], first + size[which][chosen], -1)
                    for d, t in set(zip(doc[chosen].tolist(), text[which][chosen].tolist())):
                        items[kind][d].add("" if ids[t] is None else str(ids[t]))
        before = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(np.cumsum(cover, 1) > 0, 1)], 1)
        exact, near = before[:, postings.starts + postings.words] - before[:, postings.starts]
        return pa.RecordBatch.from_arrays(
            [postings.ids, pa.array(postings.words), pa.array(exact), pa.array([sorted(x) for x in items[0]], pa.list_(pa.string())),
             pa.array(near), pa.array([sorted(x) for x in items[1]], pa.list_(pa.string()))],
            [part.split()[0] for part in RESULT.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column("file").to_pylist():
                with open_file(address) as file:
                    while size := file.read(8):
                        yield search(Postings(file.read(int.from_bytes(size, "little"))))

    write_positions(docs, folder)
    files = spark.read.parquet(f"{folder}/files")
    return files.repartition(spark.sparkContext.defaultParallelism * 4, "file").mapInArrow(run, RESULT)
