"""Toxicity by classifier chains: one linear model for each category, in order.

Each model sees which words and marks a text holds and the probabilities of the
categories before it. For training these come from models that have not seen
the text (out of fold), as they will when the chain is applied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.texts import WORDS_AND_MARKS, labelled_sample, text_bytes, text_udf, tokens

BUCKET_BITS = 18
#: Labelled documents that a chain is fitted on, and the fewest of them that a feature must occur in.
SAMPLE = 10_000
LEAST_DOCUMENTS = 3
FOLDS = 3
STEPS = 120
RATE = 0.1
#: Weight of the sum of absolute weights: it leaves most tokens of long texts without any say.
PENALTY = 3e-4


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every distinct hashed token of each text, in order of rows."""
    hashes, rows = tokens(*text_bytes(column), WORDS_AND_MARKS)
    keys = np.unique(rows << BUCKET_BITS | (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return keys >> BUCKET_BITS, keys & (1 << BUCKET_BITS) - 1


@dataclass
class Linear:
    """Logistic model of hashed tokens and of the probabilities of earlier categories."""

    tokens: np.ndarray
    earlier: np.ndarray
    bias: float

    def probabilities(self, rows: np.ndarray, buckets: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        score = np.bincount(rows, weights=self.tokens[buckets], minlength=len(earlier))
        return 1 / (1 + np.exp(-np.clip(score + earlier @ self.earlier + self.bias, -30, 30)))


def fit_linear(rows: np.ndarray, buckets: np.ndarray, earlier: np.ndarray, label: np.ndarray) -> Linear:
    """Sparse logistic regression by full-batch Adam over the features of at least LEAST_DOCUMENTS rows.

    Both classes weigh the same, so a rare category is not drowned by the texts without it.
    """
    seen, place, count = np.unique(buckets, return_inverse=True, return_counts=True)
    often = count >= LEAST_DOCUMENTS
    number = np.cumsum(often) - 1
    rows, place = rows[often[place]], number[place[often[place]]]
    n_tokens, n_earlier = int(often.sum()), earlier.shape[1]
    weights = np.zeros(n_tokens + n_earlier + 1)
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3) if len(label) else 0.5
    importance = np.where(label > 0.5, 0.5 / share, 0.5 / (1 - share)) / max(len(label), 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        score = np.bincount(rows, weights=weights[place], minlength=len(label))
        score += earlier @ weights[n_tokens:-1] + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) * importance
        slope = np.concatenate([np.bincount(place, weights=error[rows], minlength=n_tokens),
                                earlier.T @ error, [error.sum()]])
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        scale = np.sqrt(second / (1 - 0.99**step)) + 1e-6
        weights -= RATE * first / (1 - 0.9**step) / scale
        shrunk = np.abs(weights[:n_tokens]) - RATE * PENALTY / scale[:n_tokens]
        weights[:n_tokens] = np.sign(weights[:n_tokens]) * np.maximum(shrunk, 0)
    spread = np.zeros(1 << BUCKET_BITS)
    spread[seen[often]] = weights[:n_tokens]
    return Linear(spread, weights[n_tokens:-1], float(weights[-1]))


def fit_links(rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray, fold: np.ndarray) -> list[Linear]:
    """The models of a chain, one for each column of ``labels``."""
    earlier, links = np.empty((len(labels), 0)), []
    for label in labels.T:
        links.append(fit_linear(rows, buckets, earlier, label))
        held_out = np.empty(len(label))
        for k in range(FOLDS):
            inside = fold != k
            own, number = inside[rows], np.cumsum(inside) - 1
            model = fit_linear(number[rows[own]], buckets[own], earlier[inside], label[inside])
            held_out[~inside] = model.probabilities(rows, buckets, earlier)[~inside]
        earlier = np.column_stack([earlier, held_out])
    return links


@dataclass
class Chain:
    """A fitted chain; ``probabilities`` is usable as any column expression."""

    categories: list[str]
    links: list[Linear]

    def score(self, column: pa.Array) -> np.ndarray:
        rows, buckets = features(column)
        earlier = np.empty((len(column), 0))
        for link in self.links:
            earlier = np.column_stack([earlier, link.probabilities(rows, buckets, earlier)])
        return earlier

    def probabilities(self, text: Column) -> Column:
        """An array with the probability of each category, in the chain's order; a null text counts as empty."""

        def work(column: pa.Array) -> pa.Array:
            scores = self.score(column)
            ends = np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(scores.ravel()))

        return text_udf(work, "array<double>")(text)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], size: int = SAMPLE) -> Chain:
    """Fit a chain for the 0/1 columns ``categories`` of ``labels`` on at most ``size`` labelled documents.

    Tokens are hashed where the texts lie; one task fits all models on the features of this bounded sample.
    Labels with a null are left out. Without any labelled document every probability is one half.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buckets = features(batch.column("text"))
            cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            own = [buckets[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), *map(batch.column, categories)],
                                             ["buckets", *categories])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        own = [np.frombuffer(x, "<u4") for x in table["buckets"].to_pylist()] if table else []
        rows = np.repeat(np.arange(len(own)), [len(x) for x in own]).astype(np.int64)
        buckets = np.concatenate([np.empty(0, "<u4"), *own]).astype(np.int64)
        labels = np.column_stack([table[c].to_numpy() for c in categories]) if table else np.empty((0, len(categories)))
        for link in fit_links(rows, buckets, labels.astype(float), np.arange(len(own)) % FOLDS):
            yield pa.RecordBatch.from_arrays(
                [pa.array([link.tokens.tobytes()]), pa.array([link.earlier], pa.list_(pa.float64())),
                 pa.array([link.bias])], ["tokens", "earlier", "bias"])

    schema = ", ".join(["buckets binary", *(f"`{c}` double" for c in categories)])
    wanted = labels.select("doc_id", *(F.col(c).cast("double").alias(c) for c in categories))
    rows = (labelled_sample(docs, wanted, size).mapInArrow(hashed, schema).repartition(1)
            .sortWithinPartitions("buckets").mapInArrow(fit, "tokens binary, earlier array<double>, bias double")
            .collect())
    return Chain(categories, [Linear(np.frombuffer(r["tokens"]), np.array(r["earlier"]), r["bias"]) for r in rows])
