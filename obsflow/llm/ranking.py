"""Ranked search for the words of given texts, with exact scores and geometric blocks of postings.

A first pass writes the postings of the queries' terms and counts documents and words. A second pass takes some thousand documents at
a time. It orders them by likeness and cuts every term's posting list into blocks of neighbours. A block's summary
holds, for each term that a query has together with the list's term, the highest score that any of its documents gets for it. The
summaries' sums bound the scores of all documents in a block, so a query leaves out only blocks
that can't reach its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.files import open_file, pack_arrays, unpack_arrays, write_file
from obsflow.llm.queries import read_queries, write_queries
from obsflow.llm.texts import slices, text_bytes
from obsflow.llm.words import term_hashes

#: Documents in a block, and centres around which documents are ordered.
BLOCK, CENTRES = 32, 32
#: Scores of documents for terms that are held at a time, 8 bytes each.
CELLS = 6_000_000
#: Postings of one file.
FILE_POSTINGS = 4_000_000
LAST = np.iinfo(np.int64).max  # stands for a missing doc_id, which comes last among equals
FOUND = "item_id long, doc_id long, score long"


@lru_cache(maxsize=2)
def query_terms(address: str) -> tuple[np.ndarray, list[int | None], list[np.ndarray]]:
    """The sorted terms of a block of queries, the queries' ids, and each one's distinct terms by number."""
    ids, data, offsets = read_queries(address)
    hashes, row = term_hashes(data, offsets)
    terms, number = np.unique(hashes, return_inverse=True)
    own: dict[int | None, set[int]] = {i: set() for i in ids}
    for i, term in zip(row.tolist(), number.tolist()):
        own[ids[i]].add(term)
    return terms, list(own), [np.array(sorted(x), np.int64) for x in own.values()]


@lru_cache(maxsize=2)
def companions(address: str) -> list[np.ndarray]:
    """For each term the sorted terms of all queries that hold it."""
    terms, _, own = query_terms(address)
    out: list[set[int]] = [set() for _ in terms]
    for numbers in own:
        for term in numbers.tolist():
            out[term].update(numbers.tolist())
    return [np.array(sorted(x), np.int64) for x in out]


def write_postings(docs: DataFrame, folder: str, block: str) -> None:
    """Postings of the block's terms in ``docs``. ``folder/files`` has each file's numbers of documents with words,
    of words, and of documents that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = query_terms(block)[0]
        ids, words, keys, times = [], [], [], []

        def close() -> pa.RecordBatch:
            key, n = np.concatenate(keys), np.concatenate(words)
            doc, term = key // len(terms), key % len(terms)
            frame = pack_arrays(np.array([LAST if i is None else i for i in ids], "<i8"), n.astype("<i8"),
                                doc.astype("<u4"), term.astype("<u4"), np.concatenate(times).astype("<u4"))
            return pa.RecordBatch.from_pydict({
                "file": [write_file(folder, ".postings", [frame])], "documents": [int((n > 0).sum())], "words": [int(n.sum())],
                "holders": [np.bincount(term, minlength=len(terms))]})

        for batch in slices(batches, "text"):
            hashes, row = term_hashes(*text_bytes(batch.column("text")))
            place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = terms[place] == hashes
            key, count = np.unique((row[known] + len(ids)) * len(terms) + place[known], return_counts=True)
            keys.append(key)
            times.append(count)
            words.append(np.bincount(row, minlength=batch.num_rows))
            ids += batch.column("doc_id").to_pylist()
            if sum(map(len, keys)) > FILE_POSTINGS:
                yield close()
                ids, words, keys, times = [], [], [], []
        if ids:
            yield close()

    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(run, "file string, documents long, words long, holders array<long>").write.parquet(f"{folder}/files"))


class Shard:
    """Some documents with their scores for all terms, in geometric blocks."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, score: np.ndarray, together: list[np.ndarray]):
        self.ids, self.scores = ids, np.zeros((len(ids), len(together)), np.int64)
        self.scores[doc, term] = score
        likeness = self.scores.astype(np.float32)
        centres = likeness[::max(1, len(ids) // CENTRES)]
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1)
        nearest = (likeness @ centres.T).argmax(1)
        order = np.lexsort([doc, nearest[doc], term])
        self.doc, cuts = doc[order], np.searchsorted(term[order], np.arange(len(together) + 1)).tolist()
        self.lists = [(a, b) for a, b in zip(cuts, cuts[1:])]
        self.summaries = [np.maximum.reduceat(self.scores[self.doc[a:b, None], own], np.arange(0, b - a, BLOCK))
                          if b > a else None for (a, b), own in zip(self.lists, together)]

    def search(self, terms: np.ndarray, places: list[np.ndarray], k: int, best: np.ndarray) -> np.ndarray:
        """The k best (score, doc_id) of ``best`` and this shard's documents; ``places`` says where summaries hold the terms."""
        held = [(t, own) for t, own in zip(terms.tolist(), places) if self.summaries[t] is not None]
        if not held:
            return best
        bound = np.concatenate([self.summaries[t][:, own].sum(1) for t, own in held])
        start = np.concatenate([np.arange(*self.lists[t], BLOCK) for t, _ in held])
        end = np.concatenate([np.minimum(np.arange(*self.lists[t], BLOCK) + BLOCK, self.lists[t][1]) for t, _ in held])
        order = np.argsort(-bound, kind="stable")
        seen, at, step = np.zeros(len(self.ids), bool), 0, 4
        while at < len(order):
            least = max(best[-1, 0], 1) if len(best) == k else 1
            chosen = order[at:at + step]
            chosen = chosen[bound[chosen] >= least]  # equal scores can still win by a smaller doc_id
            if not len(chosen):
                break
            new = np.zeros(len(self.ids), bool)
            for a, b in zip(start[chosen].tolist(), end[chosen].tolist()):
                new[self.doc[a:b]] = True
            docs = np.flatnonzero(new & ~seen)
            seen |= new
            score = self.scores[docs[:, None], terms].sum(1)
            found = np.stack([score, self.ids[docs]], 1)[score >= least]
            best = np.concatenate([best, found])
            best = best[np.lexsort([best[:, 1], -best[:, 0]])[:k]]
            at, step = at + step, step * 2
        return best


def _search_block(spark: SparkSession, docs: DataFrame, folder: str, block: str, k: int, cells: int) -> DataFrame:
    """The best documents of every task for the queries of one block."""
    write_postings(docs, folder, block)
    files = spark.read.parquet(f"{folder}/files")
    n_docs, n_words = files.agg(F.sum("documents"), F.sum("words")).first()
    # One number for each term of the block, whose size is bounded.
    counted = files.select(F.posexplode("holders")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos").collect()
    holders = np.array([row.n for row in counted], np.int64)
    weight = np.floor(1000 * np.log((2 * (n_docs or 0) + 2) / (2 * holders + 1))).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, items, own = query_terms(block)
        together = companions(block)
        places = [[np.searchsorted(together[t], numbers) for t in numbers.tolist()] for numbers in own]
        best = [np.empty((0, 2), np.int64) for _ in own]
        for batch in batches:
            for address in batch.column("file").to_pylist():
                with open_file(address) as file:
                    ids, n, doc, term, times = unpack_arrays(file.read(), "<i8", "<i8", "<u4", "<u4", "<u4")
                length = 50 + 50 * n * n_docs // max(n_words, 1)
                times = times.astype(np.int64)
                score = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
                size = max(BLOCK, cells // max(len(terms), 1))
                for first in range(0, len(ids), size):
                    a, b = np.searchsorted(doc, [first, first + size])
                    if b > a:
                        shard = Shard(ids[first:first + size], doc[a:b].astype(np.int64) - first, term[a:b].astype(np.int64), score[a:b], together)
                        best = [shard.search(numbers, place, k, found) for numbers, place, found in zip(own, places, best)]
        rows = [(item, None if doc_id == LAST else doc_id, score)
                for item, found in zip(items, best) for score, doc_id in found.tolist()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["item_id", "doc_id", "score"])

    return files.select("file").repartition(spark.sparkContext.defaultParallelism * 2, "file").mapInArrow(run, FOUND)


def search(spark: SparkSession, docs: DataFrame, queries: DataFrame, folder: str, k: int = 50,
           cells: int = CELLS) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that score highest for each text of ``queries`` (item_id, text).

    With N documents that have words, L words in all, n in this document, df documents that hold a term and tf occurrences here,
    a term scores floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 20 (50 + 50nN div L))); a document's
    score sums over the distinct terms of the query. Columns: item_id, rank (from 1), doc_id, score. Documents without a positive score are
    left out; equal scores rank by doc_id, a null one last. ``folder`` is a new shared folder that keeps the postings. Null texts have no
    terms, queries that share an item_id are one, rows that repeat a doc_id are ranked each, other columns are ignored, and
    an empty table gives no rows. ``cells`` bounds the scores that a task holds at a time.
    """
    blocks = write_queries(queries, folder)
    parts = [_search_block(spark, docs, f"{folder}/{i}", block, k, cells) for i, block in enumerate(blocks) if len(query_terms(block)[0])]
    found = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], FOUND)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
