"""Near-duplicate texts by BagMinHash over multisets of word shingles.

Every shingle draws points of a Poisson process over time and weight. Its weight
axis is cut into the intervals [0,1), [1,2), [2,4), ...; a count covers whole
intervals, and of the last one those points that lie below it. The earliest
point in each place of the signature is the same for two texts with a
probability equal to their weighted Jaccard similarity. Texts that share a band
are candidates, and the overlap of their multisets is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.components import components
from obsflow.llm.texts import mix, slices, text_bytes, tokens
from obsflow.session import workspace

WORDS_IN_SHINGLE = 5
LIKE = 0.8
#: A pair at similarity 0.8 misses all bands once in 37,000 times.
BANDS, ROWS = 20, 4
PLACES = BANDS * ROWS
#: One bit of each place is kept as a mark. A pair at 0.8 differs in a tenth of them, in more than this once in a million.
MOST_MARKS_APART = 22
#: Texts of its band that one without a link to the band's main group meets at first, and how many times as many after each turn.
FIRST_MET, MORE_MET = 16, 8
#: 64-bit numbers that hold the parities of a text's shingles.
PARITIES = 8


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: key (unique, sorted), row, hash and count.

    A shingle is five words in a row, in lower case; a text of fewer words is one shingle, one without words has none.
    """
    words, rows = tokens(*text_bytes(column))
    n = len(words)
    hashes, last = words.copy(), np.ones(n, np.int64)
    for step in range(1, WORDS_IN_SHINGLE):
        inside = rows[step:] == rows[:n - step] if n > step else np.empty(0, bool)
        hashes[:max(0, n - step)][inside] = mix(hashes[:max(0, n - step)][inside] * np.uint64(3) + words[step:][inside])
        last[:max(0, n - step)][inside] += 1
    first = np.ones(n, bool)
    first[1:] = rows[1:] != rows[:-1]
    keep = (last == WORDS_IN_SHINGLE) | first
    hashes, rows = hashes[keep], rows[keep]
    keys, place, counts = np.unique(mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                    return_index=True, return_counts=True)
    return keys, rows[place], hashes[place], counts


def signatures(column: pa.Array) -> np.ndarray:
    """BagMinHash signature of each text, [rows, PLACES]; a text without words has infinite values."""
    _, rows, hashes, counts = shingles(column)
    out = np.full((len(column), PLACES), np.inf)
    flat = out.reshape(-1)
    level = 0
    while len(rows):
        low, width = (0, 1) if level == 0 else (1 << level - 1, 1 << level - 1)
        row, count = rows, (counts - low) / width  # from 1 on the whole interval is covered
        seed = mix(hashes + np.uint64((level + 1) * 0xD6E8FEB86659FD93 % 2**64))
        time, point = np.zeros(len(row)), 0
        while len(row):
            point += 1
            draw = mix(seed + np.uint64(point * 0x9E3779B97F4A7C15 % 2**64))
            time = time - np.log(((draw >> np.uint64(12)).astype(float) + 0.5) / 2**52) / (PLACES * width)
            other = mix(draw)
            below = (other >> np.uint64(32)).astype(float) / 2**32 < count
            place = row * PLACES + ((other & np.uint64(0xFFFFFFFF)) % np.uint64(PLACES)).astype(np.int64)
            np.minimum.at(flat, place[below], time[below])
            open_ = time < out.max(1)[row]
            row, count, seed, time = row[open_], count[open_], seed[open_], time[open_]
        more = counts > low + width
        rows, hashes, counts = rows[more], hashes[more], counts[more]
        level += 1
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    parts = signature.view(np.uint64).reshape(len(signature), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for part in range(ROWS):
        keys = mix(keys * np.uint64(3) + parts[:, :, part])
    return keys.view(np.int64)


def marks(signature: np.ndarray) -> np.ndarray:
    """One bit for each place, in two 64-bit numbers."""
    bits = np.zeros((len(signature), 128), np.uint8)
    bits[:, :PLACES] = mix(signature.view(np.uint64)) & np.uint64(1)
    return np.packbits(bits, axis=1).view(np.int64)


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    (keys, rows, _, counts), (other_keys, other_rows, _, other_counts) = shingles(left), shingles(right)
    _, a, b = np.intersect1d(keys, other_keys, assume_unique=True, return_indices=True)
    size = [np.bincount(r, weights=c, minlength=len(left)) for r, c in ((rows, counts), (other_rows, other_counts))]
    shared = np.bincount(rows[a], weights=np.minimum(counts[a], other_counts[b]), minlength=len(left))
    return shared / np.maximum(size[0] + size[1] - shared, 1)


def similar(pairs: DataFrame, texts: DataFrame, like: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose ``texts`` (id, text) are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "left"):
            enough = pa.array(similarity(batch.column("left"), batch.column("right")) >= like)
            yield batch.select(["a", "b"]).filter(enough)

    left, right = texts.toDF("a", "left"), texts.toDF("b", "right")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def parities(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """Whether an odd number of a text's shingles falls on each bit, [n, PARITIES].

    A shingle that one of two texts lacks changes one bit, so these never differ in more bits than the texts in shingles.
    """
    bits = (mix(hashes) % np.uint64(64 * PARITIES)).astype(np.int64)
    totals = np.bincount(rows * 64 * PARITIES + bits, weights=counts, minlength=n * 64 * PARITIES).astype(np.int64)
    return np.packbits((totals & 1).astype(np.uint8).reshape(n, -1), axis=1).view(np.int64)


def shingle_measures(texts: DataFrame) -> DataFrame:
    """For each of ``texts`` (id, text): id, size (its shingles), own (those that no other text holds) and parity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, rows, hashes, counts = shingles(batch.column("text"))
            columns = [batch.column("id").take(pa.array(rows)), pa.array(hashes.view(np.int64)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "shingle", "n"])

    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, rows, hashes, counts = shingles(batch.column("text"))
            total = np.bincount(rows, weights=counts, minlength=batch.num_rows).astype(np.int64)
            parity = [pa.array(part) for part in parities(rows, hashes, counts, batch.num_rows).T]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(total), pa.StructArray.from_arrays(parity, names)], ["id", "size", "parity"])

    names = [f"p{i}" for i in range(PARITIES)]
    schema = f"id long, size long, parity struct<{', '.join(f'{name}: long' for name in names)}>"
    single = (texts.mapInArrow(run, "id long, shingle long, n long").groupBy("shingle")
              .agg(F.count("*").alias("texts"), F.min("id").alias("id"), F.min("n").alias("n")).where("texts = 1")
              .groupBy("id").agg(F.sum("n").alias("own")))
    return texts.mapInArrow(size, schema).join(single, "id", "left").fillna(0, ["own"])


def able(a: str, b: str, like: float) -> Column:
    """Whether two texts can be similar enough, from their sizes, own shingles and parities.

    They share at most what the one with more shingles of its own leaves, and differ at least in as many as their parities.
    """
    both = F.col(f"size_{a}") + F.col(f"size_{b}")
    shared = F.least(F.col(f"size_{a}") - F.col(f"own_{a}"), F.col(f"size_{b}") - F.col(f"own_{b}"))
    apart = sum(F.bit_count(F.col(f"parity_{a}.p{i}").bitwiseXOR(F.col(f"parity_{b}.p{i}"))) for i in range(PARITIES))
    return (shared * (1 + like) >= both * like - 1e-6) & (apart * (1 + like) <= both * (1 - like) + 1e-6)


def turn_of(place: Column) -> Column:
    """The turn in which the text at ``place`` (from 0) of a band is met; the first n turns cover FIRST_MET * MORE_MET ** (n - 1) places."""
    return F.greatest(F.lit(0), F.ceil(F.log(float(MORE_MET), (place + 1) / FIRST_MET))).cast("int")


def text_digest(text: Column) -> Column:
    """SHA-256 of a text; a null text equals an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def near_documents(spark: SparkSession, docs: DataFrame, like: float = LIKE) -> DataFrame:
    """Near-duplicates among ``docs`` (doc_id, text): for each row doc_id, the text's digest, component_id and kept.

    Equal texts count once, as their smallest doc_id; a null text equals an empty one. component_id is the smallest
    doc_id reachable by links of at least ``like``, and kept marks that document. A row without doc_id is kept.
    Different texts under one doc_id are grouped each on its own; of those in one component, kept marks a single text.

    In each band the texts are compared with its leader, the one with the smallest share of shingles found nowhere else,
    which in a group of near copies is closest to their common source. Any that it does not link to then meet the band's other texts
    in turns, a few first and more each time, where marks, parities and shingles of their own allow a link. A text stops once it
    is in the leader's component; only texts that never get there meet the whole band. So all links between components are
    found, and a large group of near copies is never compared pair by pair.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            signature = signatures(batch.column("text"))
            keys = [row if words else [] for row, words in zip(band_keys(signature), np.isfinite(signature[:, 0]))]
            bits = marks(signature)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(bits[:, 0]), pa.array(bits[:, 1])], ["doc_id", "digest", "bands", "low", "high"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    known = rows.where("doc_id is not null")
    digest = text_digest(F.col("text")).alias("digest")
    signed = (known.select("doc_id", digest, "text")
              .mapInArrow(hashed, "doc_id long, digest binary, bands array<long>, low long, high long").checkpoint())
    texts = signed.groupBy("digest").agg(F.min("doc_id").alias("holder"), *(F.first(c).alias(c) for c in ("bands", "low", "high")))
    # Numbers in order of doc_id, as one doc_id can be the smallest of several texts.
    texts = texts.orderBy("holder", "digest").withColumn("id", F.monotonically_increasing_id()).checkpoint()

    members = texts.select("id", "low", "high", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    place = F.pmod(F.xxhash64("id", "band"), "n")
    members = (members.join(crowded, "band").withColumn("turn", turn_of(place)).withColumn("last_turn", turn_of(F.col("n") - 1))
               .drop("n").checkpoint())
    folder = workspace(spark, "candidate-texts")
    wanted = texts.join(members.select("id").distinct(), "id").select("id", F.col("holder").alias("doc_id"), "digest")
    (known.select("doc_id", digest, "text").join(wanted, ["doc_id", "digest"]).select("id", "text").distinct()
     .write.parquet(folder))
    candidates = spark.read.parquet(folder)

    members = members.join(shingle_measures(candidates), "id").checkpoint()
    leader = F.min(F.struct(F.col("own") / F.col("size"), "id", "size", "own", "parity")).alias("first")
    leaders = members.groupBy("band").agg(leader).select(
        "band", F.col("first.id").alias("leader"), *(F.col(f"first.{c}").alias(f"{c}_leader") for c in ("size", "own", "parity")))
    led = members.withColumnsRenamed({"size": "size_id", "own": "own_id", "parity": "parity_id"}).join(leaders, "band").checkpoint()
    stars = led.where("id != leader").where(able("id", "leader", like)).select(F.col("id").alias("a"), F.col("leader").alias("b"))
    links = similar(stars.distinct(), candidates, like).checkpoint()
    joined = components(links).checkpoint()
    for turn in range(1 + (led.agg(F.max("last_turn")).first()[0] or 0)):
        grouped = joined.toDF("id", "component")
        left = (led.where(F.col("last_turn") >= turn).join(grouped, "id", "left").join(joined.toDF("leader", "main"), "leader", "left")
                .withColumn("component", F.coalesce("component", "id")).where(F.col("component") != F.coalesce("main", "leader"))
                .where(F.col("size_id") - F.col("own_id") >= F.col("size_id") * like - 1e-6))
        left = left.select("band", *(F.col(c).alias(n) for c, n in {
            "id": "a", "component": "component_a", "low": "low_a", "high": "high_a",
            "size_id": "size_a", "own_id": "own_a", "parity_id": "parity_a"}.items()))
        met = led.where((F.col("turn") == turn) & (F.col("id") != F.col("leader"))).join(grouped, "id", "left")
        marks_apart = F.bit_count(F.col("low").bitwiseXOR(F.col("low_a"))) + F.bit_count(F.col("high").bitwiseXOR(F.col("high_a")))
        pairs = (left.join(met, "band").where(F.coalesce("component", "id") != F.col("component_a"))
                 .where(able("a", "id", like)).where(marks_apart <= MOST_MARKS_APART)
                 .select(F.greatest("a", "id").alias("a"), F.least("a", "id").alias("b")).distinct())
        links = similar(pairs, candidates, like).checkpoint()
        if not links.isEmpty():
            joined = components(joined.toDF("a", "b").union(links)).checkpoint()

    firsts = texts.select(F.col("id").alias("component"), F.col("holder").alias("component_id"))
    named = (texts.select("id", "digest").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
             .join(firsts, "component").select("digest", "component_id", (F.col("id") == F.col("component")).alias("first")))
    found = signed.select("doc_id", "digest").join(named, "digest").select(
        "doc_id", "digest", "component_id", (F.col("first") & (F.col("component_id") == F.col("doc_id"))).alias("kept"))
    return found.union(rows.where("doc_id is null").select("doc_id", digest, F.lit(None).cast("long"), F.lit(True)))
