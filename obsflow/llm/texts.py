"""Whole texts as flat byte arrays inside tasks: slicing of batches, rolling hashes, tokens."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
SLICE_BYTES = 512 << 10

SPACES = b" \t\n\r\x0b\x0c"
#: Class of each byte: 0 for white space, 1 for anything else.
WORDS = np.array([0 if b in SPACES else 1 for b in range(256)], np.uint8)
#: Class of each byte: 0 white space, 1 letters, digits and bytes of non-ASCII text, 2 punctuation.
WORDS_AND_MARKS = np.array(
    [0 if b in SPACES else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column (null: empty) and the offsets at which its rows begin and end."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each slice holds about ``size`` bytes of text, or one longer row.

    After each slice, memory that Arrow keeps from earlier batches goes back to the system: workers live on between tasks.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        for first, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(first, end - first)
            pa.default_memory_pool().release_unused()


_held: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of BASE and of its inverse, modulo 2**64. The longest series asked for is kept."""
    if not _held or len(_held[0]) < n:
        _held.clear()
        for factor in (BASE, pow(BASE, -1, 1 << 64)):
            series = np.full((n >> 18) + 1 << 18, factor, np.uint64)
            series[0] = 1
            _held.append(np.cumprod(series, out=series))
    return _held[0], _held[1]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums of a polynomial over the bytes; see ``span_hashes``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0][:len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end; equal bytes hash equally wherever they stand."""
    return (prefix[end] - prefix[start]) * powers(len(prefix))[1][start]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def tokens(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS,
           lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every token: a longest run of one non-zero byte class, ASCII letters in lower case or as is."""
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    kind = classes[data]
    cut = np.empty(len(data) + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    start, end = cuts[:-1], cuts[1:]
    real = kind[start] > 0
    start, end = start[real], end[real]
    return (mix(span_hashes(prefix_hashes(LOWER[data] if lower else data), start, end)),
            np.searchsorted(offsets, start, side="right") - 1)


def text_udf(work: Callable[[pa.Array], pa.Array], kind: str):
    """An Arrow UDF of a text column that gives ``work`` a slice of rows at a time."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = slices([pa.RecordBatch.from_arrays([column], ["text"])], "text")
            yield pa.concat_arrays([work(part.column(0)) for part in parts] or [work(column)])

    return F.arrow_udf(run, kind)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Documents joined with at most ``size`` rows of ``labels``, those whose doc_id has the smallest hashes.

    The sample of labels is broadcast, so documents are read once and not shuffled.
    """
    rows = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id")
