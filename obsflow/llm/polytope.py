"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by three rounds of random signs and a fast Hadamard
transform; its hash is the nearest of the 2 x d signed unit vectors, two such
hashes make a bucket, and further probes are the next nearest corners. Pairs
that share a bucket in any table are candidates, and their cosine is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.components import components

TABLES = 8
PROBES = 3
LIKE = 0.9
#: Buckets with more vectors are split into blocks that meet pair by pair.
BLOCK = 2048
SEED = 7


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row, in place; the width is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        low, high = pairs[:, :, 0].copy(), pairs[:, :, 1].copy()
        pairs[:, :, 0], pairs[:, :, 1] = low + high, low - high
        step *= 2
    return x


def corners(x: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two nearest corners of each row after rotation, and how much farther the second one is."""
    turned = x
    for flip in signs:
        turned = hadamard(turned * flip) / np.sqrt(x.shape[1])
    size = np.abs(turned)
    rows, first = np.arange(len(x)), size.argmax(1)
    best = size[rows, first]
    size[rows, first] = -1
    second = size.argmax(1)
    places = np.stack([first, second], 1)
    return places * 2 + (turned[rows[:, None], places] > 0), best - size[rows, second]


def bucket_keys(x: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Keys of unit vectors, [rows, tables, probes]: the vector's own bucket, then the nearest others."""
    width = 1 << max(1, int(x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    random, keys = np.random.default_rng(SEED), np.empty((len(x), tables, probes), np.int64)
    for table in range(tables):
        signs = random.choice([-1.0, 1.0], (2, 3, width))
        (a, gap_a), (b, gap_b) = corners(x, signs[0]), corners(x, signs[1])
        swap = gap_a <= gap_b
        other = np.stack([np.where(swap, a[:, 1], a[:, 0]), np.where(swap, b[:, 0], b[:, 1])], 1)
        last = np.stack([np.where(swap, a[:, 0], a[:, 1]), np.where(swap, b[:, 1], b[:, 0])], 1)
        choices = np.stack([np.stack([a[:, 0], b[:, 0]], 1), other, last, np.stack([a[:, 1], b[:, 1]], 1)], 1)
        choices = choices[:, :probes]
        keys[:, table] = (table * 2 * width + choices[:, :, 0]) * 2 * width + choices[:, :, 1]
    return keys


def linked_pairs(keys: np.ndarray, x: np.ndarray, group: np.ndarray, like: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group with a cosine of at least ``like`` whose first shared bucket is this group's.

    ``keys`` holds each row's buckets, ``group`` the sorted buckets the rows stand in. A pair meets in several
    buckets but counts in the first alone.
    """
    found, offset = [(np.empty(0, np.int64), np.empty(0, np.int64))], 1
    left = np.flatnonzero(group[:-1] == group[1:])
    while len(left):
        for start in range(0, len(left), 1 << 14):
            i = left[start:start + (1 << 14)]
            i = i[np.einsum("ij,ij->i", x[i], x[i + offset]) >= like]
            shared = keys[i][:, :, :, None] == keys[i + offset][:, :, None, :]
            first = np.where(shared, keys[i][:, :, :, None], np.iinfo(np.int64).max).min((1, 2, 3), initial=np.iinfo(np.int64).max)
            i = i[first == group[i]]
            found.append((i, i + offset))
        offset += 1
        left = left[left + offset < len(group)]
        left = left[group[left] == group[left + offset]]
    return tuple(np.concatenate(side) for side in zip(*found))


def count_links(batches: Iterator[pa.RecordBatch], like: float) -> Iterator[pa.RecordBatch]:
    """Links of each row within the groups of a partition sorted by bucket and block."""

    def work(table: pa.Table) -> pa.RecordBatch:
        vectors = [np.frombuffer(v, "<f8") for v in table["vector"].to_pylist()]
        x = np.zeros((len(vectors), max(map(len, vectors))))
        for row, vector in enumerate(vectors):
            x[row, :len(vector)] = vector
        keys = np.array(table["keys"].to_pylist(), np.int64).reshape(len(x), TABLES, PROBES)
        ids, copies, bucket, own, low, high = (
            table[c].to_numpy() for c in ("id", "copies", "bucket", "own", "low", "high"))
        i = np.arange(0)
        pairs = [(i, i)]
        cuts = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        block = np.zeros(len(x), np.int64)
        block[cuts] = 1
        block = np.cumsum(block)
        # Buckets in blocks occur in several groups, so each run of groups without a repeated bucket is apart.
        split = np.flatnonzero(high > 0)
        for rows in [np.flatnonzero(high == 0), *np.split(split, np.flatnonzero(np.diff(block[split])) + 1)]:
            a, b = linked_pairs(keys[rows], x[rows], bucket[rows], like)
            a, b = rows[a], rows[b]
            across = (np.minimum(own[a], own[b]) == low[a]) & (np.maximum(own[a], own[b]) == high[a])
            pairs.append((a[across], b[across]))
        a, b = (np.concatenate(side) for side in zip(*pairs))
        links = np.bincount(a, weights=copies[b], minlength=len(x)) + np.bincount(b, weights=copies[a], minlength=len(x))
        lowest, before = ids.copy(), None
        while before is None or (lowest != before).any():
            before = lowest.copy()
            np.minimum.at(lowest, a, before[b])
            np.minimum.at(lowest, b, before[a])
        some = links > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(lowest[some])], ["id", "n", "lowest"])

    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held else table
        place = np.column_stack([held[c].to_numpy() for c in ("bucket", "low", "high")])
        last = len(place) - int((place[::-1] == place[-1]).all(1).cumprod().sum())
        if last:
            yield work(held.slice(0, last))
            held = held.slice(last)
    if held:
        yield work(held)


def near_vectors(vectors: DataFrame, like: float = LIKE) -> DataFrame:
    """Links between the rows of ``vectors`` (vec_id, embedding) with a cosine of at least ``like``.

    Returns vec_id, n_links, component_id (the smallest vec_id reachable by links) and kept (it is the smallest).
    Equal vectors are hashed once and count as linked. Vectors that are null, empty or zero, hold a null or a
    non-finite component, or have no id link with nothing; so do vectors of different lengths.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("embedding").offsets.to_numpy())
            for length in np.unique(lengths):
                rows = pa.array(np.flatnonzero(lengths == length))
                for start in range(0, len(rows), 1024):
                    part = batch.take(rows.slice(start, 1024))
                    x = part.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
                    x = x / np.abs(x).max(1, keepdims=True)
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    keys = bucket_keys(x).reshape(len(x), -1) * 65536 + length % 65536
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), part.column("copies"), pa.array([row.tobytes() for row in x], pa.binary()),
                         pa.array(list(keys), pa.list_(pa.int64()))], ["id", "copies", "vector", "keys"])

    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0))
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    keyed = distinct.mapInArrow(hashed, "id long, copies long, vector binary, keys array<long>").checkpoint()

    # A bucket with many vectors becomes blocks, and a group for each pair of blocks.
    places = keyed.select("id", F.explode("keys").alias("bucket"))
    large = places.groupBy("bucket").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1))
    groups = (places.join(large, "bucket", "left").withColumn("own", F.pmod(F.xxhash64("id"), blocks))
              .select("id", "bucket", "own", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
              .select("id", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    place = ["bucket", "low", "high"]
    found = (groups.join(keyed, "id").repartition(*place).sortWithinPartitions(*place)
             .mapInArrow(lambda batches: count_links(batches, like), "id long, n long, lowest long")
             .groupBy("id", "lowest").agg(F.sum("n").alias("n")).checkpoint())
    joined = components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    members = (usable.join(distinct, "embedding").select("vec_id", "id", "copies")
               .join(links, "id", "left").join(joined, "id", "left")
               .select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")).distinct())
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
