"""Query texts in block files, which tasks read one at a time: neither a broadcast nor a join, however many there are."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.files import open_file, pack_arrays, unpack_arrays, write_file
from obsflow.llm.texts import text_bytes

#: Bytes of text in one block, about; a single longer text still makes one.
BLOCK_BYTES = 2 << 20


def write_queries(queries: DataFrame, folder: str, key: str = "item_id", text: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> list[str]:
    """Write the texts to ``folder`` and return the addresses of the blocks. Texts that share a key share a block."""

    def write(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("text", "ascending")]).combine_chunks()
        ids = table.column("key").to_pylist()
        data, offsets = text_bytes(pa.concat_arrays(table.column("text").chunks))
        frame = pack_arrays(np.array([i or 0 for i in ids], "<i8"), np.array([i is None for i in ids]), data, offsets)
        return pa.table({"file": [write_file(folder, ".queries", [frame])]})

    rows = queries.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("key"), F.lit(1 + size // block_bytes))
    return [row.file for row in rows.groupBy(block).applyInArrow(write, "file string").collect()]


@lru_cache(maxsize=2)
def read_queries(address: str) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Keys, bytes and offsets of one block's texts, in order of their keys."""
    with open_file(address) as file:
        ids, missing, data, offsets = unpack_arrays(file.read(), "<i8", "?", "u1", "<i8")
    return [None if gone else i for i, gone in zip(ids.tolist(), missing.tolist())], data, offsets
