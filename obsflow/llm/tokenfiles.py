"""Token files: ids ranked by frequency, in byte-aligned variable-length code.

A file holds whole documents in ascending order of id:

    magic 8 bytes, then the number of documents, ids, distinct ids and data bytes (4 x int64)
    document ids (int64 each) and their numbers of ids (int64 each)
    the distinct ids, most frequent first (uint32 each)
    control bytes, two bits for each id: the bytes of its rank less one
    data bytes: the ranks, low byte first, without leading zero bytes

Control and data bytes lie apart, so numpy decodes a file by table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.files import open_file, write_file
from obsflow.llm.texts import slices
from obsflow.llm.wordtokens import encode_column

MAGIC = b"RANKIDS1"
IDS_PER_FILE = 8_000_000
#: Smaller ids, as those of a vocabulary are, are counted in a table; others are sorted.
COUNTED_IDS = 1 << 20
#: Stands for a missing document id in a file.
NO_ID = -(1 << 63)
#: For each control byte, the lengths of the four ranks it describes.
LENGTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)], np.uint8)


def pack_ids(doc_ids: list[int | None], ids: list[bytes]) -> list[bytes]:
    """The parts of one file; ``ids`` holds each document's ids as unsigned 32-bit integers."""
    flat = np.frombuffer(b"".join(ids), "<u4")
    if flat.max(initial=0) < COUNTED_IDS:
        place, count = flat, np.bincount(flat)
        distinct = np.flatnonzero(count)
    else:
        distinct, place, count = np.unique(flat, return_inverse=True, return_counts=True)
    used = np.flatnonzero(count)
    order = np.argsort(-count[used], kind="stable")
    rank = np.empty(len(count), np.uint32)
    rank[used[order]] = np.arange(len(order), dtype=np.uint32)
    ranks = rank[place]
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(size) // 4) * 4, np.uint8)
    codes[:len(size)] = size - 1
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    as_bytes = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = as_bytes[np.arange(4, dtype=np.uint8) < size[:, None]]
    head = np.array([len(doc_ids), len(flat), len(distinct), len(data)], "<i8")
    index = np.array([[NO_ID if i is None else i for i in doc_ids], [len(x) // 4 for x in ids]], "<i8")
    return [MAGIC, head.tobytes(), index.tobytes(), distinct[order].astype("<u4").tobytes(),
            control.tobytes(), data.tobytes()]


def unpack_ids(file) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of ids, and all ids of an open file."""
    if file.read(8) != MAGIC:
        raise ValueError("not a token file")
    n_docs, n_ids, n_distinct, n_data = np.frombuffer(file.read(32), "<i8").tolist()
    doc_ids, counts = np.frombuffer(file.read(16 * n_docs), "<i8").reshape(2, n_docs)
    distinct = np.frombuffer(file.read(4 * n_distinct), "<u4")
    size = LENGTHS[np.frombuffer(file.read(-(-n_ids // 4)), np.uint8)].reshape(-1)[:n_ids]
    data = np.frombuffer(file.read(n_data) + bytes(3), np.uint8)
    start = np.cumsum(size, dtype=np.int64) - size
    ranks = data[start].astype(np.uint32)
    for more in range(1, int(size.max(initial=1))):
        longer = size > more
        ranks[longer] |= data[start[longer] + more].astype(np.uint32) << np.uint32(8 * more)
    return doc_ids, counts, distinct[ranks]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      ids_per_file: int = IDS_PER_FILE) -> None:
    """Tokenize ``docs`` (doc_id, text) and write them to ``folder`` in ascending order of doc_id.

    A null text is empty and gives the end id alone; a null doc_id comes first; rows
    that repeat a doc_id are all written, ordered by text. ``folder/files`` lists the
    files with their order and sizes. An empty table writes no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        held = number = 0

        def close() -> pa.RecordBatch:
            address = write_file(folder, ".ids", pack_ids(doc_ids, ids))
            return pa.RecordBatch.from_pylist([{"number": number, "file": address, "n_ids": held}], schema=rows)

        for batch in slices(batches, "text"):
            for doc_id, own in zip(batch.column("doc_id").to_pylist(),
                                   encode_column(tokenizer, batch.column("text"), end_id)):
                doc_ids.append(doc_id)
                ids.append(own)
                held += len(own) // 4
                if held >= ids_per_file:
                    yield close()
                    doc_ids, ids, held, number = [], [], 0, number + 1
        if ids:
            yield close()

    rows = pa.schema([("number", pa.int64()), ("file", pa.string()), ("n_ids", pa.int64())])
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(write, "number long, file string, n_ids long")
     .withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/files"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: doc_id, start (ids before it), ids (unsigned 32-bit, little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as file:
                    doc_ids, counts, ids = unpack_ids(file)
                ends = np.cumsum(counts)
                # A few documents at a time, so that a batch of decoded ids stays small.
                step = np.flatnonzero(np.diff(ends // 500_000, prepend=-1)).tolist()
                for first, end in zip(step, [*step[1:], len(ends)]):
                    cuts = np.concatenate([ends[first:end] - counts[first:end], ends[end - 1:end]])
                    data = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), end - first,
                        [None, pa.py_buffer(((cuts - cuts[0]) * 4).tobytes()),
                         pa.py_buffer(ids[cuts[0]:cuts[-1]].tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[first:end], mask=doc_ids[first:end] == NO_ID),
                         pa.array(cuts[:-1] + row["start"]), data.cast(pa.binary())], ["doc_id", "start", "ids"])

    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return (placed.repartition(spark.sparkContext.defaultParallelism * 4, "file")
            .mapInArrow(read, "doc_id long, start long, ids binary"))
