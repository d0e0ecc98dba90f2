"""Quality selection by importance resampling over hashed n-grams.

Two generative models, one of documents known to be good and one of the whole
corpus, give each hashed word and word pair a probability. A document's log
weight is the log of the ratio of its probabilities under the two, and a sample
without replacement in proportion to the weights is the top k of log weight
plus Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.texts import WORDS_AND_MARKS, labelled_sample, mix, slices, text_bytes, text_udf, tokens

BUCKET_BITS = 16
#: Good documents that the target model is counted from.
SAMPLE = 20_000
#: A document is unlike the target if it is e**10 times likelier in the corpus at large.
MARGIN = 10.0
#: Standard deviations beyond which a count tells the target from the corpus.
DEVIATIONS = 4.0
#: Any word followed by itself counts as the same n-gram, so that repetition stands out.
REPEATED = np.uint64(0x5E1F << 48)


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word, mark and pair of neighbours, case kept."""
    hashes, rows = tokens(*text_bytes(column), WORDS_AND_MARKS, lower=False)
    pairs = np.where(hashes[:-1] == hashes[1:], REPEATED, mix(hashes[:-1] * np.uint64(3) + hashes[1:]))
    inside = rows[:-1] == rows[1:]
    buckets = np.concatenate([hashes, pairs[inside]]) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.concatenate([rows, rows[1:][inside]])


def count_grams(docs: DataFrame) -> np.ndarray:
    """Occurrences of each bucket over all texts: summed in each task, then over tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(grams(batch.column("text"))[0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    out = np.zeros(1 << BUCKET_BITS)
    for row in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


@dataclass
class Importance:
    """Log ratio of target to corpus for each bucket."""

    ratios: np.ndarray

    def log_weight(self, text: Column) -> Column:
        """Log importance weight of a text; null and empty texts weigh 0."""

        def work(column: pa.Array) -> pa.Array:
            buckets, rows = grams(column)
            return pa.array(np.bincount(rows, weights=self.ratios[buckets], minlength=len(column)))

        return text_udf(work, "double")(text)


def fit_importance(docs: DataFrame, good: DataFrame, size: int = SAMPLE) -> Importance:
    """Count both models: the corpus over all of ``docs``, the target over at most ``size`` doc_ids of ``good``.

    A bucket weighs 0 where its count in the target is within DEVIATIONS of what the corpus lets expect, so a small
    target doesn't hold the rare words of other documents against them.
    """
    corpus = count_grams(docs)
    target = count_grams(labelled_sample(docs, good.select("doc_id"), size))
    expected = (corpus + 1) / (corpus.sum() + len(corpus)) * target.sum()
    telling = np.abs(target - expected) > DEVIATIONS * np.sqrt(expected + 1)
    return Importance(np.where(telling, np.log((target + 1) / (expected + 1)), 0.0))


def top_threshold(scores: DataFrame, column: str, k: int) -> int:
    """The k-th largest value of a long column, found from its highest bits down in four counts."""
    low, left = -(1 << 63), k
    for shift in (48, 32, 16, 0):
        part = F.shiftright(F.col(column) - F.lit(low) if shift < 48 else F.col(column), shift)
        inside = scores if shift == 48 else scores.where(F.col(column).between(low, low + (1 << shift + 16) - 1))
        for value, n in sorted(inside.groupBy(part).count().collect(), reverse=True):
            if left <= n:
                low = (value << shift) + (low if shift < 48 else 0)
                break
            left -= n
    return low


def gumbel_top_k(scores: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """The k rows of ``scores`` (doc_id, log_weight) with the largest log weight plus Gumbel noise.

    Noise follows from doc_id and seed, so a run can be repeated; rows that tie with the last one all stay.
    ``scores`` is read several times and should be stored.
    """
    if k <= 0:
        return scores.limit(0)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    key = ((F.col("log_weight") - F.log(-F.log(uniform))) * 1e6).cast("long")
    keyed = scores.withColumn("_key", key)
    return keyed.where(F.col("_key") >= top_threshold(keyed, "_key", k)).drop("_key")


def resample(docs: DataFrame, good: DataFrame, size: int | None = None, seed: int = 0) -> DataFrame:
    """Sample documents like the ``good`` ones: doc_id and log_weight of the ``size`` rows chosen.

    By default the sample is as large as the number of documents within MARGIN of the target. An empty table
    gives no rows; null texts weigh 0.
    """
    model = fit_importance(docs, good)
    scores = docs.select("doc_id", model.log_weight(F.col("text")).alias("log_weight")).checkpoint()
    if size is None:
        size = scores.where(F.col("log_weight") >= -MARGIN).count()
    return gumbel_top_k(scores, size, seed)
