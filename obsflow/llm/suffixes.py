"""Removal of passages that an earlier document holds, by sorting suffixes.

Every passage of LENGTH bytes belongs to the smallest hash among its 24-byte
pieces, so equal passages meet in one bucket wherever they stand. Neighbouring
passages with the same smallest piece travel together as one stretch of text.

1. Documents are stored in packs of a few megabytes.
2. Each pack lists its pieces; buckets tell which of them other packs hold too.
3. Each pack sends its stretches with such pieces, equal ones once. Stretches
   with one hash are compared byte by byte.
4. A bucket sorts all suffixes of its stretches. Two suffixes are compared by
   binary search over prefix hashes for their common extension, so a comparison
   takes a few steps however much they share. The order is checked byte by byte,
   and replaced by a sort of the bytes where hashes misled it. Neighbours that
   agree in LENGTH bytes hold the same passage; the smallest document of each
   such group is its first holder.
5. Each pack removes the passages whose first holder is a smaller document.

A passage found in very many documents costs one entry for each pack. Packs and
buckets exchange one row for each pair of them, whose columns hold plain arrays,
so that a task reads or writes all its rows at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.llm.texts import mix, powers, prefix_hashes, slices, span_hashes, text_bytes
from obsflow.llm.words import take
from obsflow.session import workspace

LENGTH = 50
#: Where eight bytes are read at a time to compare whole passages.
STEPS = (*range(0, LENGTH - 8, 8), LENGTH - 8)
PIECE = 24
PACK_BYTES = 2 << 20
#: Text of all packs for each bucket; about a third of it or less arrives there.
BUCKET_BYTES = 6 << 20
#: Text of a bucket that is sorted at once.
SORTED_BYTES = 512 << 10
CACHED_BYTES = 128 << 10
NO_ID = np.iinfo(np.int64).max
#: What a bucket tells a pack: the stretch, the first passage in it, how many follow with that one, and their first holder.
FOUND = {"number": "<i8", "offset": "<i4", "count": "<i4", "holder": "<i8"}


def packed(batch: pa.RecordBatch) -> bytes:
    """A batch with all its columns, compressed."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An array as a binary column whose rows begin and end at ``bounds``."""
    ends = (bounds * values.itemsize).astype(np.int64)
    values = np.ascontiguousarray(values)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values)]).cast(pa.binary())


def numbers(column: pa.Array | pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The arrays in all rows of a binary column as one, and the bounds of each row."""
    data, offsets = text_bytes(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    return data.view(kind), offsets // np.dtype(kind).itemsize


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with the same smallest piece: its hash, the first passage's start, and their number.

    Works on a few documents at a time, so that its arrays stay in the processor's cache.
    """
    parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    cuts = np.flatnonzero(np.diff(offsets[:-1] // CACHED_BYTES, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(offsets) - 1]):
        pieces, start, count = _stretches(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        parts.append((pieces, start + offsets[a], count))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(data) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    prefix = prefix_hashes(data)
    low = mix((prefix[PIECE:] - prefix[:-PIECE]) * powers(len(prefix))[1][:len(prefix) - PIECE])
    width, wanted = 1, LENGTH - PIECE + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    inside = row[:len(low)] == row[LENGTH - 1:]
    start = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (inside[1:] != inside[:-1])]))
    count = np.diff(start, append=len(low))
    start, count = start[inside[start]], count[inside[start]]
    return low[start], start, count


class Pack:
    """The stretches of one pack of documents; equal ones share a number."""

    def __init__(self, batch: pa.RecordBatch, buckets: int):
        self.batch = batch
        self.data, self.offsets = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        self.pieces, self.start, self.count = stretches(self.data, self.offsets)
        self.bucket = (self.pieces >> np.uint64(32)).astype(np.int64) % buckets
        self.short = self.pieces.astype(np.uint32)
        self.doc = ids[np.searchsorted(self.offsets, self.start, side="right") - 1]

    def piece_lists(self) -> tuple[pa.Array, pa.Array]:
        """Buckets, and the distinct pieces of each as 32-bit numbers."""
        keys = np.unique(self.bucket << 32 | self.short)
        cuts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
        return pa.array(keys[cuts] >> 32), binary(keys.astype("<u4"), np.append(cuts, len(keys)))

    def repeated(self, shared: pa.StructArray) -> None:
        """Keep the stretches whose piece occurs again, here or in other packs, and number the distinct ones."""
        keys = self.bucket << 32 | self.short
        distinct, place, times = np.unique(keys, return_inverse=True, return_counts=True)
        bucket, (pieces, bounds) = shared.field("bucket").to_numpy(), numbers(shared.field("pieces"), "<u4")
        again = (times > 1) | np.isin(distinct, np.repeat(bucket, np.diff(bounds)) << 32 | pieces)
        keep = again[place]
        self.start, self.count, self.bucket, self.short, self.doc = (
            x[keep] for x in (self.start, self.count, self.bucket, self.short, self.doc))
        content = np.empty(len(self.start), np.uint64)
        cuts = np.flatnonzero(np.diff(self.start // CACHED_BYTES, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(content)]):
            start, end = self.start[a:b], self.start[a:b] + self.count[a:b] + LENGTH - 1
            content[a:b] = mix(span_hashes(prefix_hashes(self.data[start[0]:end.max()]), start - start[0], end - start[0]))
        other = None
        while other is None or len(other):
            order = np.lexsort((self.doc, content, self.bucket))
            new = np.ones(len(order), bool)
            new[1:] = content[order][1:] != content[order][:-1]
            copy, first = order[~new], order[new][np.cumsum(new)[~new] - 1]
            same = self.count[copy] == self.count[first]
            same[same] = alike(self.data, self.start[copy[same]], self.start[first[same]], self.count[copy[same]] + LENGTH - 1)
            other = copy[~same]
            content[other] += np.uint64(1)  # different stretches with one hash part here
        self.number = np.empty(len(order), np.int64)
        self.number[order] = np.cumsum(new) - 1
        self.first = order[new]  # of each distinct stretch, where the smallest document holds it

    def texts(self) -> list[pa.Array]:
        """For each bucket the number of its first distinct stretch; of all of them documents, pieces, lengths and packed text."""
        first = self.first
        cuts = np.flatnonzero(np.diff(self.bucket[first], prepend=-1))
        bounds = np.append(cuts, len(first))
        lengths = self.count[first] + LENGTH - 1
        text = [zstandard.compress(take(self.data, self.start[first[a:b]], lengths[a:b]).tobytes(), 1)
                for a, b in zip(bounds, bounds[1:])]
        return [pa.array(self.bucket[first[cuts]]), pa.array(cuts), binary(self.doc[first], bounds), binary(self.short[first], bounds),
                binary(lengths.astype("<i4"), bounds), pa.array(text, pa.binary())]

    def removed(self, holders: pa.StructArray) -> np.ndarray:
        """Which bytes lie in a passage that a smaller document holds."""
        change = np.zeros(len(self.data) + 1, np.int32)

        def remove(start: np.ndarray, count: np.ndarray) -> None:
            np.add.at(change, start, 1)
            np.add.at(change, start + count + LENGTH - 1, -1)

        later = self.doc > self.doc[self.first][self.number]
        remove(self.start[later], self.count[later])
        order = np.argsort(self.number, kind="stable")
        bounds = np.searchsorted(self.number[order], np.arange(len(self.first) + 1))
        found = [numbers(holders.field(name), kind)[0] for name, kind in FOUND.items()]
        for part in range(0, len(found[0]), 4096):  # a stretch can stand in many places
            number, offset, count, holder = (column[part:part + 4096] for column in found)
            times = bounds[number + 1] - bounds[number]
            which = np.repeat(np.arange(len(number)), times)
            own = order[np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + bounds[number][which]]
            later = self.doc[own] > holder[which]
            remove(self.start[own[later]] + offset[which[later]], count[which[later]])
        return np.cumsum(change, dtype=np.int32, out=change)[:-1] > 0


def before(data: np.ndarray, prefix: np.ndarray, a: np.ndarray, b: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the suffix at ``a`` sorts before that at ``b``, and whether they agree in LENGTH bytes.

    Binary search finds their common extension by comparing hashes; ``known`` bytes are known to agree.
    """
    inverse = powers(len(prefix))[1]
    low, high = np.full(len(a), known), np.full(len(a), LENGTH)
    base_a, base_b, inverse_a, inverse_b = prefix[a], prefix[b], inverse[a], inverse[b]
    for _ in range((LENGTH - known).bit_length()):
        middle = (low + high + 1) // 2
        same = (prefix[a + middle] - base_a) * inverse_a == (prefix[b + middle] - base_b) * inverse_b
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        high = np.maximum(low, high)
    equal = low == LENGTH
    step = np.minimum(low, LENGTH - 1)
    return ~equal & (data[a + step] < data[b + step]), equal


def leading(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes from each position as one number that sorts like them."""
    return np.lib.stride_tricks.sliding_window_view(data, 8)[at].copy().view(">u8").ravel().astype(np.uint64)


def alike(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ``size`` bytes from ``a`` and from ``b``, at least eight, are equal."""
    same = np.ones(len(a), bool)
    if len(a):
        steps = (size + 7) // 8
        which = np.repeat(np.arange(len(a)), steps)
        step = np.arange(len(which)) - np.repeat(np.cumsum(steps) - steps, steps)
        step = np.minimum(8 * step, size[which] - 8)
        same[which[leading(data, a[which] + step) != leading(data, b[which] + step)]] = False
    return same


def neighbours(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, bool]:
    """Which passages at ``at`` equal the one before, and whether all are in order of their bytes."""
    same, ordered = np.ones(len(at) - 1, bool), True
    for step in STEPS:
        part = leading(data, at + step)
        ordered = ordered and not (same & (part[1:] < part[:-1])).any()
        same &= part[1:] == part[:-1]
    return same, ordered


def sort_suffixes(data: np.ndarray, prefix: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The suffixes at ``at`` in order of their first LENGTH bytes: 16 bytes as numbers, then mergesort of ties."""
    one, two = leading(data, at), leading(data, at + 8)
    order = np.lexsort((two, one))
    at, one, two = at[order], one[order], two[order]
    new = np.ones(len(at), bool)
    new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    first = np.flatnonzero(new)
    size = np.diff(first, append=len(at))
    begin, n = np.repeat(first, size), np.repeat(size, size)
    width = 1
    tied = np.flatnonzero(n > width)
    while len(tied):
        # Each element finds its place among those of the half that its own is merged with.
        index = tied - begin[tied]
        half, inside = index // width, index % width
        left = half % 2 == 0
        low = np.minimum(np.where(left, half + 1, half - 1) * width, n[tied])
        floor, high = low.copy(), np.minimum(low + width, n[tied])
        looking = np.flatnonzero(low < high)
        while len(looking):
            middle = (low[looking] + high[looking]) // 2
            other = at[begin[tied[looking]] + middle]
            less, equal = before(data, prefix, other, at[tied[looking]], 16)
            less |= equal & ~left[looking]
            low[looking[less]] = middle[less] + 1
            high[looking[~less]] = middle[~less]
            looking = looking[low[looking] < high[looking]]
        place = begin[tied] + half // 2 * 2 * width + inside + low - floor
        moved = at[tied]
        at[place] = moved
        width *= 2
        tied = tied[n[tied] > width]
    return at


def first_holders(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each position of the texts the smallest document with the passage there (NO_ID: no whole passage)."""
    text = np.repeat(np.arange(len(docs)), np.diff(offsets))
    holder = np.full(len(data), NO_ID)
    if len(data) < LENGTH:
        return holder
    every = np.flatnonzero(text[:len(data) - LENGTH + 1] == text[LENGTH - 1:])
    holder[every] = docs[text[every]]
    # Passages whose hash occurs once have no equal; of those with one hash, one is sorted for all.
    prefix = prefix_hashes(data)
    _, one, back, times = np.unique(span_hashes(prefix, every, every + LENGTH),
                                    return_index=True, return_inverse=True, return_counts=True)
    one, again = every[one], times[back] > 1
    every = every[again]
    if not len(every):
        return holder
    at = sort_suffixes(data, prefix, one[times > 1])
    rank = np.zeros(len(data), np.int64)
    rank[at] = np.arange(len(at))
    at = every[np.argsort(rank[one[back[again]]], kind="stable")]
    same, ordered = neighbours(data, at)
    if not ordered:
        # Different passages with one hash can part equal ones or take their place: sort by the bytes themselves.
        at = every[np.lexsort([leading(data, every + step) for step in reversed(STEPS)])]
        same, _ = neighbours(data, at)
    group = np.flatnonzero(np.append(True, ~same))
    holder[at] = np.repeat(np.minimum.reduceat(docs[text[at]], group), np.diff(group, append=len(at)))
    return holder


def find_holders(table: pa.Table) -> pa.Table:
    """For one bucket: the passages of each pack that a smaller document outside it holds."""
    (doc, rows), (piece, _), (lengths, _) = (
        numbers(table[name], kind) for name, kind in (("docs", "<i8"), ("pieces", "<u4"), ("lengths", "<i4")))
    whole = b"".join(zstandard.decompress(x) for x in table["text"].to_pylist())
    text = binary(np.frombuffer(whole, np.uint8), np.append(0, np.cumsum(lengths, dtype=np.int64)))
    codes = text.dictionary_encode()
    code = codes.indices.to_numpy()
    # Equal passages have the same smallest piece, so texts are sorted by piece and taken a few pieces at a time.
    piece_of = np.empty(len(codes.dictionary), np.uint32)
    piece_of[code] = piece
    order = np.argsort(piece_of, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    code, piece_of = place[code], piece_of[order]
    smallest = np.full(len(order), NO_ID)
    np.minimum.at(smallest, code, doc)
    data, offsets = text_bytes(codes.dictionary.take(pa.array(order)))
    new = np.flatnonzero(np.diff(piece_of.astype(np.int64), prepend=-1))
    cuts = new[np.flatnonzero(np.diff(offsets[new] // SORTED_BYTES, prepend=-1))].tolist()
    holder = np.concatenate([first_holders(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], smallest[a:b])
                             for a, b in zip(cuts, [*cuts[1:], len(order)])])
    # Runs of passages with one holder.
    cut = np.ones(len(data), bool)
    cut[1:] = holder[1:] != holder[:-1]
    cut[offsets[:-1]] = True
    start = np.flatnonzero(cut)
    count, value = np.diff(start, append=len(data)), holder[start]
    bounds = np.searchsorted(start, offsets)
    times = bounds[code + 1] - bounds[code]
    which = np.repeat(np.arange(len(code)), times)
    run = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + bounds[code][which]
    earlier = value[run] < doc[which]
    which, run = which[earlier], run[earlier]
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[which]
    number = table["first"].to_numpy()[row] + which - rows[row]
    bounds = np.searchsorted(row, np.arange(len(rows)))
    found = zip((number, start[run] - offsets[code[which]], count[run], value[run]), FOUND.values())
    return pa.table([table["pack"], *(binary(x.astype(kind), bounds) for x, kind in found)], ["pack", *FOUND]).filter(
        pa.array(np.diff(bounds) > 0))


def find_shared(table: pa.Table) -> pa.Table:
    """For one bucket: the pieces of each pack that other packs hold too."""
    pieces, bounds = numbers(table["pieces"], "<u4")
    order = np.argsort(pieces, kind="stable")
    same = pieces[order][1:] == pieces[order][:-1]
    shared = np.zeros(len(pieces), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    bounds = np.append(0, np.cumsum(shared))[bounds]
    return pa.table([table["bucket"], table["pack"], binary(pieces[shared], bounds)], ["bucket", "pack", "pieces"])


def remove_repeats(spark: SparkSession, docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Remove from each text every byte in a passage of LENGTH bytes that a document with a smaller doc_id holds.

    Returns all columns of ``docs`` (doc_id, text and any others) with kept (the remaining bytes), n_bytes,
    n_removed and n_spans (runs of removed bytes). A null text is empty. A null doc_id counts as the largest; rows
    that share a doc_id do not affect each other. Columns of ``docs`` with the names of new ones are replaced. An empty
    table gives no rows. With ``as_text``, kept is text without the bytes of characters that a cut went through.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    folder = workspace(spark, "packed-documents")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text", PACK_BYTES), first):
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([packed(batch)], pa.binary())], ["pack", "data"])

    def list_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column("pack"), batch.column("data")):
                bucket, pieces = Pack(unpacked(data.as_py()), buckets).piece_lists()
                yield pa.RecordBatch.from_arrays([bucket, pa.repeat(number, len(bucket)), pieces], ["bucket", "pack", "pieces"])

    def opened(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Pack]]:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            pack = Pack(unpacked(row.column("data")[0].as_py()), buckets)
            pack.repeated(row.column("shared").flatten())
            yield row, pack
            pa.default_memory_pool().release_unused()  # workers live on between tasks

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, pack in opened(batch):
                bucket, *texts = pack.texts()
                yield pa.RecordBatch.from_arrays([bucket, pa.repeat(row.column("pack")[0], len(bucket)), *texts],
                                                 ["bucket", "pack", "first", "docs", "pieces", "lengths", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, pack in opened(batch):
                gone = pack.removed(row.column("holders").flatten())
                offsets = pack.offsets
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                first = offsets[:-1][np.diff(offsets) > 0]
                begins[first] = gone[first]
                total, spans = (np.searchsorted(np.flatnonzero(x), offsets) for x in (gone, begins))
                left = offsets - total
                kept = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(offsets) - 1,
                    [None, pa.py_buffer(left.tobytes()), pa.py_buffer(pack.data[~gone].tobytes())]).cast(pa.binary())
                if as_text:
                    kept = pa.array([x.decode("utf-8", "ignore") for x in kept.to_pylist()], pa.string())
                columns = [kept, *(pa.array(np.diff(x)) for x in (offsets, total, spans))]
                yield pa.RecordBatch.from_arrays([*pack.batch.columns, *columns], out.fieldNames())

    docs.mapInArrow(store, "pack long, data binary").write.parquet(f"{folder}/packs")
    packs = spark.read.parquet(f"{folder}/packs")
    shared = (packs.mapInArrow(list_pieces, "bucket long, pack long, pieces binary").groupBy("bucket")
              .applyInArrow(find_shared, "bucket long, pack long, pieces binary")
              .groupBy("pack").agg(F.collect_list(F.struct("bucket", "pieces")).alias("shared")))
    shared.write.parquet(f"{folder}/shared")
    packs = packs.join(spark.read.parquet(f"{folder}/shared"), "pack", "left")
    texts = "bucket long, pack long, first long, docs binary, pieces binary, lengths binary, text binary"
    holders = (packs.mapInArrow(send, texts).groupBy("bucket")
               .applyInArrow(find_holders, ", ".join(["pack long", *(f"{name} binary" for name in FOUND)]))
               .groupBy("pack").agg(F.collect_list(F.struct(*FOUND)).alias("holders")))
    out = T.StructType([*docs.schema.fields, T.StructField("kept", T.StringType() if as_text else T.BinaryType()),
                        *(T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans"))])
    return packs.join(holders, "pack", "left").mapInArrow(cut, out)
