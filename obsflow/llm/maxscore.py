"""Exact top-k search by MaxScore over shards of integer vectors.

Each dimension is a query term, and its postings in a shard are the vectors to
whose score it adds. Terms whose bounds together stay under a query's k-th best
score are not essential: while that score is positive, a vector found in no
essential posting cannot enter the result. The rest is scored on essential terms
first, then term by term while it can still compete. The best of all shards are
merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD = 4096
QUERIES = 1024
#: Groups of shards that are searched side by side for each block of queries.
LANES = 48
PROBE = 8


class Best:
    """The k best vectors so far for each query of a block, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores: list[np.ndarray] = [np.empty(0, np.int64)] * queries
        self.ids: list[np.ndarray] = [np.empty(0, np.int64)] * queries

    def floor(self, query: int) -> int | None:
        """Least score that can still enter, or None while there is room."""
        return int(self.scores[query][-1]) if len(self.scores[query]) == self.k else None

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[query], scores]), np.concatenate([self.ids[query], ids])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores[query], self.ids[query] = scores[order], ids[order]


def search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, best: Best) -> None:
    """Search one shard for all queries of a block; ``x`` has a row for each dimension."""
    high, low = x.max(1), x.min(1)
    for number, (own, values) in enumerate(zip(query_ids, q)):
        bounds = np.maximum(np.maximum(values * high, values * low), 0)
        order = np.argsort(bounds, kind="stable")
        floor, rows = best.floor(number), np.flatnonzero(ids != own)
        essential, rest = order, order[:0]
        if floor is not None:
            n = int(np.searchsorted(np.cumsum(bounds[order]), floor))
            essential, rest = order[n:], order[:n][::-1]
            if floor > 0:  # otherwise a vector without any posting can still enter
                posted = ((x[essential] > 0) & (values[essential] > 0)[:, None]).any(0)
                posted |= ((x[essential] < 0) & (values[essential] < 0)[:, None]).any(0)
                rows = rows[posted[rows]]
        scores = values[essential] @ x[essential] if len(essential) else np.zeros(x.shape[1], np.int64)
        scores = scores[rows]
        left = int(bounds[rest].sum())
        for start in range(0, len(rest), PROBE):
            able = scores + left >= floor
            rows, scores, terms = rows[able], scores[able], rest[start:start + PROBE]
            scores = scores + values[terms] @ x[np.ix_(terms, rows)]
            left -= int(bounds[terms].sum())
        if floor is not None:
            rows, scores = rows[scores >= floor], scores[scores >= floor]
        best.add(number, scores, ids[rows])


def packed(size: int):
    """Pack rows (vec_id, embedding) into blocks of at most ``size``, components as floor(256 x)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                vectors = part.column("embedding").to_pylist()
                x = np.zeros((max(map(len, vectors)), len(vectors)), "<i8")
                for column, vector in enumerate(vectors):
                    x[:len(vector), column] = np.floor(256 * np.array(vector, float))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("vec_id").to_numpy().astype("<i8").tobytes()]), pa.array([x.tobytes()])], ["ids", "x"])

    return run


def unpacked(ids: bytes, x: bytes, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and components with a row for each dimension, at least ``width`` of them."""
    numbers = np.frombuffer(ids, "<i8")
    values = np.frombuffer(x, "<i8").reshape(-1, len(numbers))
    return numbers, np.pad(values, ((0, max(0, width - len(values))), (0, 0)))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """For each row of ``queries`` the k rows of ``vectors`` (both vec_id, embedding) with the largest inner product.

    Components count as floor(256 x). Returns query_id, rank from 1, vec_id and score, ties to the smaller vec_id;
    a query's own vec_id is no candidate. Rows without an id or with a null or non-finite component take no part,
    and a shorter vector counts as followed by zeros.
    """

    def usable(rows: DataFrame) -> DataFrame:
        odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.select(F.col("vec_id").cast("long"), "embedding").where(
            F.col("vec_id").isNotNull() & ~odd & (F.size("embedding") > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = best = None

        def found() -> pa.RecordBatch:
            own = np.repeat(query_ids, [len(x) for x in best.ids])
            return pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))],
                ["query_id", "vec_id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                block, lane, *blobs = (batch.column(c)[row].as_py() for c in ("block", "lane", "query_ids", "q", "ids", "x"))
                if place != (block, lane):
                    if best:
                        yield found()
                    place = block, lane
                    query_ids, q = unpacked(*blobs[:2])
                    best = Best(len(query_ids), k)
                ids, x = unpacked(*blobs[2:], len(q))
                search(ids, x, query_ids, np.pad(q, ((0, len(x) - len(q)), (0, 0))).T, best)
        if best:
            yield found()

    lanes = F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane")
    asking = usable(queries)
    blocks = asking.repartition(asking.count() // QUERIES + 1).mapInArrow(packed(QUERIES), "ids binary, x binary")
    blocks = blocks.withColumn("block", F.monotonically_increasing_id()).checkpoint()
    shards = usable(vectors).mapInArrow(packed(SHARD), "ids binary, x binary")
    shards = shards.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(LANES)).cast("int"))
    asked = blocks.select("block", F.col("ids").alias("query_ids"), F.col("x").alias("q"), lanes)
    met = asked.join(shards, "lane").repartition("block", "lane").sortWithinPartitions("block", "lane")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(run, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
