"""Packing of token sequences into fixed windows by minimum bin slack."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.texts import slices
from obsflow.llm.wordtokens import encode_column

WINDOW = 2048
#: Remainders that a task gathers before it fills windows from them.
POOL = 8192
#: Rows that a task returns at once, so that it never holds all pieces of its pool twice.
ROWS = 512
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to take each length so that the sum comes closest to ``capacity`` from below.

    Bit s of ``reach`` says that some choice sums to s. Counts enter as blocks of 1, 2, 4, ...
    pieces, and the choice is read back from the states before each block.
    """
    reach, mask, trail = 1, (2 << capacity) - 1, []
    for length in sorted(counts, reverse=True):
        left, block = min(counts[length], capacity // length), 1
        while left > 0:
            block = min(block, left)
            trail.append((length, block, reach))
            reach |= reach << length * block & mask
            left -= block
            block *= 2
        if reach >> capacity & 1:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, block, before in reversed(trail):
        if not before >> total & 1:
            chosen[length] += block
            total -= length * block
    return dict(chosen)


class Packer:
    """Fills windows from a pool of remainders; each piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.by_length: dict[int, list[tuple]] = defaultdict(list)
        self.held = 0

    def add(self, piece: tuple) -> None:
        self.by_length[len(piece[2]) // 4].append(piece)
        self.held += 1

    def take(self, length: int) -> tuple:
        pieces = self.by_length[length]
        piece = pieces.pop()
        if not pieces:
            del self.by_length[length]
        self.held -= 1
        return piece

    def place(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Rows of one sequence."""
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            yield doc_id, start, len(ids) // 4, ids, doc_tokens, self.sequence, offset
            offset += len(ids) // 4
        self.sequence += 1

    def fill(self, leave: int) -> Iterator[tuple]:
        """Fill windows until at most ``leave`` pieces remain: the longest one, then what fits best with it.

        A gap that no choice closes takes the head of another piece, so only a task's last window has padding.
        """
        while self.held > leave:
            longest = max(self.by_length)
            pieces, room = [self.take(longest)], self.window - longest
            if room and self.held:
                counts = {length: len(x) for length, x in self.by_length.items()}
                for length, times in closest_fill(counts, room).items():
                    pieces += [self.take(length) for _ in range(times)]
                    room -= length * times
            if room and self.held:
                doc_id, start, ids, doc_tokens = self.take(max(self.by_length))
                pieces.append((doc_id, start, ids[:4 * room], doc_tokens))
                self.add((doc_id, start + room, ids[4 * room:], doc_tokens))
            yield from self.place(pieces)


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW, pool: int = POOL) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``window`` ids; one row for each piece of a document.

    Long documents are cut into whole windows; each task packs what remains of its own documents, so nothing
    is shuffled. Columns: ``SCHEMA``. A null text gives the end id alone, a null doc_id stays null, repeated
    rows are packed each, and an empty table gives no rows.
    """

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        packer = Packer(window, TaskContext.get().partitionId() << 32)
        for batch in slices(batches, "text"):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encode_column(tokenizer, batch.column("text"), end_id)):
                n = len(ids) // 4
                whole = n - n % window
                for start in range(0, whole, window):
                    yield from packer.place([(doc_id, start, ids[4 * start:4 * (start + window)], n)])
                if n > whole:
                    packer.add((doc_id, whole, ids[4 * whole:], n))
            if packer.held > pool:
                yield from packer.fill(pool // 2)
        yield from packer.fill(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(placed(batches), ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
