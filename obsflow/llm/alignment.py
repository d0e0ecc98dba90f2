"""How the tokens of two tokenizers overlap, counted over a whole corpus by external spill counting.

Tasks cut texts into words that neither tokenizer joins, and find each distinct word's overlapping tokens once.
Links, pairs of overlapping tokens, are gathered as pair-document records until a spill is full; a spill is
sorted by pair and written as one zstd run for each radix of the second tokenizer's ids. Only each run's distinct pairs
and their counts are shuffled, so a pair that stands in every document costs one record a spill. For each
radix a heap merges the sorted runs. It meets all pairs of one second id together, so the highest count of this id is known
before the totals go back to the runs, where they are added up for each document.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from obsflow.llm.files import open_file, pack_arrays, unpack_arrays, write_file
from obsflow.llm.pieces import Pieces
from obsflow.llm.texts import slices, text_bytes
from obsflow.llm.words import WordTable
from obsflow.llm.wordtokens import LETTERS, MARKS

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
#: Links of one spill, about 60 MB of memory while it is sorted.
LINKS_PER_SPILL = 4_000_000
#: Words that go to the libraries in one text, and the text before them, which keeps their beginnings as they are.
TOGETHER, LEAD = 64, " a"
#: A word that begins at a single space or line feed can stand beside others.
PLAIN = re.compile(r"[ \n][^\s\x1c-\x1f\x85▁]+")
#: What no token of the second tokenizer may hold, since texts are cut there. The first one cuts there by its rules.
JOINED = re.compile(rb"[A-Za-z][.,]|.\n|\n.", re.DOTALL)
#: Pairs are 32-bit numbers, the first tokenizer's id in the lower half. The other id is multiplied by an odd
#: number, so that the frequent low ids spread over all radixes; this only renames the ids.
HALF, SPREAD = 16, 40503
#: White space that takes two or three bytes: U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
SPACE, NOTHING = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
COUNTS = "n_a", "n_b", "n_groups", "n_links"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE)


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable bytes stand for themselves, others follow U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def merged(*sorted_arrays: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of sorted arrays, and those values that stand in more than one place."""
    values = np.sort(np.concatenate(sorted_arrays), kind="stable")
    again = np.zeros(len(values), bool)
    again[1:] = values[1:] == values[:-1]
    return values[~again], values[again]


def blanks(data: np.ndarray) -> np.ndarray:
    """Marks all bytes of white space of any kind."""
    out = (data == 32) | (data - np.uint8(9) < 5) | (data - np.uint8(28) < 4)
    text = data.tobytes()
    for space in WIDE_SPACES:
        at = text.find(space)
        while at >= 0:
            out[at:at + len(space)] = True
            at = text.find(space, at + len(space))
    return out


class Aligner:
    """Finds the links and groups of two tokenizers' tokens, a byte-level one and a merge-type one."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.second = Pieces(second)
        letters, vocabulary = byte_letters(), self.first.get_vocab()
        self.texts: tuple[list[bytes], list[bytes]] = ([b""] * (max(vocabulary.values()) + 1), self.second.texts)
        for token, i in vocabulary.items():
            if all(letter in letters for letter in token):
                self.texts[0][i] = bytes(map(letters.__getitem__, token))
        if max(map(len, self.texts)) > 1 << HALF or any(JOINED.search(text) for text in self.texts[1]):
            raise ValueError("only vocabularies of at most 65,536 tokens that end at line feeds and between letters and marks are supported")
        self.sizes = [np.array(list(map(len, texts))) for texts in self.texts]
        # For each word: its numbers of tokens, tokens, groups and links, and whether its bytes come back; its links; its groups as text.
        self.table = WordTable(self.encode_words, [np.uint32, np.uint32, np.uint8], limit=600_000)

    def encode_words(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        plain = [i for i, word in enumerate(words) if PLAIN.fullmatch(word)]
        other = set(range(len(words))).difference(plain)
        lines = [plain[i:i + TOGETHER] for i in range(0, len(plain), TOGETHER)] + [[i] for i in sorted(other)]
        good, bad, tokens = [], [], ([], [])
        while lines:
            texts = [LEAD + "".join(words[i] for i in line) for line in lines]
            found = ([x.ids for x in self.first.encode_batch_fast(texts, add_special_tokens=False)],
                     self.second.library.encode([text[1:] for text in texts], num_threads=1))
            again: list[list[int]] = []
            for line, text, *ids in zip(lines, texts, *found):
                whole = text.encode()
                if all(b"".join(map(names.__getitem__, own)) == whole for names, own in zip(self.texts, ids)):
                    good.append(line)
                    for all_ids, own in zip(tokens, ids):
                        all_ids += own
                elif len(line) > 1:
                    again += [[i] for i in line]
                else:
                    bad += line
            lines = again
        units = [i for line in good for i in (-1, *line)]
        columns = self.align([words[i] if i >= 0 else LEAD for i in units], *(np.array(x, np.int64) for x in tokens))
        place = np.empty(len(words), np.int64)
        units = np.array(units, np.int64)
        place[units[units >= 0]] = np.flatnonzero(units >= 0)
        place[bad] = len(units)  # a last row without tokens
        out = []
        for (flat, length), nothing in zip(columns, ([0] * 5, [], [])):
            flat, length = np.append(flat, np.array(nothing, flat.dtype)), np.append(length, len(nothing))
            start = np.cumsum(length) - length
            index = np.repeat(start[place], length[place])
            index += np.arange(len(index)) - np.repeat(np.cumsum(length[place]) - length[place], length[place])
            out.append((flat[index], length[place]))
        return out

    def align(self, words: list[str], a: np.ndarray, b: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Counts, links and groups of each word; the tokens ``a`` and ``b`` cover all words, one after the other."""
        ends = np.cumsum([len(word.encode()) for word in words])
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        both, common = merged(end_a, end_b)  # two tokens overlap in exactly one stretch between neighbouring ends
        links = self.pairs(a[np.searchsorted(end_a, both)], b[np.searchsorted(end_b, both)])
        counts = np.stack([np.diff(np.searchsorted(x, ends, side="right"), prepend=0)
                           for x in (end_a, end_b, common, both)] + [np.ones(len(ends), np.int64)], 1)
        group = np.concatenate([np.searchsorted(common, end_a) * 2, np.searchsorted(common, end_b) * 2 + 1])
        order = np.argsort(group, kind="stable")
        side = np.append(group[order], -1)
        last = side[1:] != side[:-1]
        mark = pa.array(np.where(last, side[:-1] % 2 + 1, 0).astype(np.int8))
        text = pc.binary_join_element_wise(pa.array(np.concatenate([a, b])[order]).cast(pa.large_string()),
                                           pa.array([",", "|", ";"], pa.large_string()).take(mark), NOTHING)
        written, cuts = text_bytes(text)
        word = np.cumsum(counts[:, 0] + counts[:, 1])
        return [(counts.reshape(-1), np.full(len(words), 5)), (links, counts[:, 3]),
                (written, np.diff(cuts[word], prepend=0))]

    @staticmethod
    def pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (b * SPREAD % (1 << HALF) << HALF | a).astype(np.uint32)

    def documents(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """For each text its counts; all links with the row of each; and the hashes of the groups."""
        data, offsets = text_bytes(pc.binary_join_element_wise(SPACE, column.cast(pa.large_string()), NOTHING))
        blank = np.append(blanks(data), True)
        inner = ((data[1:-1] == 32) | (data[1:-1] == 10)) & ~blank[:-3] & ~blank[2:-1]
        inner |= MARKS[data[1:-1]] & LETTERS[data[:-2]]
        edges, _ = merged(np.flatnonzero(inner) + 1, offsets)
        start, end = edges[:-1], edges[1:]
        rows = self.table.rows(data, start, end)
        first = np.searchsorted(start, offsets)
        counts, links, texts = self.table.columns
        own = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(counts.take(rows).reshape(-1, 5), 0, np.int64)])
        sums = own[first[1:]] - own[first[:-1]]
        whole = (sums[:, 4] == np.diff(first)) & (np.diff(offsets) > 1)
        cuts = np.concatenate([[0], np.cumsum(texts.length(rows))])[first].tolist()
        written = texts.take(rows).tobytes()
        hashes = [sha256(written[i:j - 1]).hexdigest() if ok and j > i else ""
                  for i, j, ok in zip(cuts, cuts[1:], whole.tolist())]
        sums[~whole] = 0
        held = np.repeat(np.repeat(np.arange(len(whole)), np.diff(first)), links.length(rows))
        kept = whole[held]
        return sums[:, :4], links.take(rows)[kept], held[kept], hashes


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """One aligner for each Python worker, kept between its tasks."""
    return Aligner(first, second)


def write_runs(docs: DataFrame, folder: str, first: str, second: str, radix_bits: int,
               links_per_spill: int = LINKS_PER_SPILL) -> None:
    """Write all pair-document records to ``folder``; ``folder/runs`` lists each run's distinct pairs and their counts."""

    def spill(ids: list, counts: list, hashes: list, links: list) -> pa.RecordBatch:
        keys, times = np.unique(np.concatenate(links), return_counts=True)
        pair, doc = (keys >> np.uint64(32)).astype(np.uint32), keys.astype(np.uint32)
        new = np.ones(len(pair), bool)
        new[1:] = pair[1:] != pair[:-1]
        starts = np.flatnonzero(new)
        pairs, docs_held = pair[starts], np.diff(starts, append=len(pair))
        totals = np.add.reduceat(times, starts)
        cuts = np.searchsorted(pairs.astype(np.int64) >> 32 - radix_bits, np.arange((1 << radix_bits) + 1))
        records = np.append(starts, len(pair))[cuts]
        parts = [pack_arrays(np.array([i or 0 for i in ids], "<i8"), np.array([i is None for i in ids]),
                       np.concatenate(counts).astype("<i8").reshape(-1),
                       np.frombuffer("".join(hashes).encode(), np.uint8), np.array(list(map(len, hashes)), np.uint8))]
        parts += [pack_arrays(docs_held[i:j].astype("<u4"), doc[k:m].astype("<u4"), times[k:m].astype("<u4"))
                  for i, j, k, m in zip(cuts, cuts[1:], records, records[1:])]
        address = write_file(folder, ".runs", [np.array(list(map(len, parts)), "<i8").tobytes(), *parts])
        runs = [(address, r, pack_arrays(pairs[i:j].astype("<u4"), totals[i:j].astype("<i8")))
                for r, (i, j) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())) if j > i or not r]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*runs)], ["file", "radix", "pairs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, hashes, links, held = [], [], [], [], 0
        for batch in slices(batches, "text"):
            own, pairs, rows, texts = aligner(first, second).documents(batch.column("text"))
            links.append(pairs.astype(np.uint64) << np.uint64(32) | (rows + len(ids)).astype(np.uint64))
            ids += batch.column("doc_id").to_pylist()
            counts.append(own)
            hashes += texts
            held += len(pairs)
            if held >= links_per_spill:
                yield spill(ids, counts, hashes, links)
                ids, counts, hashes, links, held = [], [], [], [], 0
        if ids:
            yield spill(ids, counts, hashes, links)

    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "file string, radix long, pairs binary")
     .write.parquet(f"{folder}/runs"))


def merge_runs(table: pa.Table) -> pa.Table:
    """Count the pairs of one radix over all runs; each run gets its pairs' totals back, doubled, plus 1 for the best of a second id."""
    runs = [unpack_arrays(data, "<u4", "<i8") for data in table.column("pairs").to_pylist()]
    out = [np.empty(len(pairs), np.int64) for pairs, _ in runs]
    filled = [0] * len(runs)

    def stream(number: int, pairs: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        for at in range(0, len(pairs), 1024):  # a few at a time become Python numbers
            yield from zip(pairs[at:at + 1024].tolist(), repeat(number), counts[at:at + 1024].tolist())

    merged = heapq.merge(*(stream(i, *run) for i, run in enumerate(runs)))
    for _, of_second in groupby(merged, lambda entry: entry[0] >> HALF):
        counted: list[tuple[int, list[int]]] = []
        for _, same in groupby(of_second, lambda entry: entry[0]):
            entries = list(same)
            counted.append((sum(entry[2] for entry in entries), [entry[1] for entry in entries]))
        best = max(total for total, _ in counted)
        for total, holders in counted:
            for number in holders:
                out[number][filled[number]] = 2 * total + (total == best)
                filled[number] += 1
    return pa.table({"file": table.column("file"), "radix": table.column("radix"),
                     "totals": pa.array([pack_arrays(x) for x in out], pa.binary())})


def add_up(table: pa.Table) -> pa.Table:
    """Stream the records of one file past their totals; one row for each of its documents."""
    totals = dict(zip(table.column("radix").to_pylist(), table.column("totals").to_pylist()))
    with open_file(table.column("file")[0].as_py()) as file:
        sizes = np.frombuffer(file.read(8 * (1 + table.column("radixes")[0].as_py())), "<i8").tolist()
        ids, missing, counts, hashes, lengths = unpack_arrays(file.read(sizes[0]), "<i8", "?", "<i8", "u1", "u1")
        added = np.zeros((2, len(ids)), np.int64)
        for radix, size in enumerate(sizes[1:]):
            held, doc, times = unpack_arrays(file.read(size), "<u4", "<u4", "<u4")
            if len(doc):
                total = np.repeat(unpack_arrays(totals[radix], "<i8")[0], held)
                np.add.at(added[0], doc, times * (total & 1))
                np.add.at(added[1], doc, times * (total >> 1))
    cuts = np.cumsum(lengths, dtype=np.int64).tolist()
    text = hashes.tobytes().decode()
    return pa.table([pa.array(ids, mask=missing), *counts.reshape(-1, len(COUNTS)).T.copy(), *added,
                     [text[a:b] for a, b in zip([0, *cuts], cuts)]], [part.split()[0] for part in RESULT.split(", ")])


def align_tokens(spark: SparkSession, docs: DataFrame, folder: str, first: str, second: str,
                 radix_bits: int | None = None) -> DataFrame:
    """Compare how two tokenizers cut ``docs`` (doc_id, text); columns: ``RESULT``, one row for each document.

    ``first`` is a byte-level tokenizer's file, which gets a space before each text; ``second`` is a merge-type
    SentencePiece model. A link is a pair of overlapping tokens, and its count is the number of links in all
    documents between the same two ids. ``n_best`` counts the links whose count is the highest of their second
    id, and ``count_sum`` adds up the counts. Groups are the stretches between places where tokens of both end.
    ``folder`` is a new shared folder that keeps the runs. Texts that are null or empty, or that
    the ids don't give back, have zeros and an empty hash. Rows that repeat a doc_id are counted each, a null
    doc_id stays null, other columns are ignored, and an empty table gives no rows.
    """
    if radix_bits is None:  # as many radixes as there are shuffle partitions, so that merges spread over all of them
        radix_bits = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length(), 4), 12)
    write_runs(docs, folder, first, second, radix_bits)
    runs = spark.read.parquet(f"{folder}/runs")
    merged = runs.groupBy("radix").applyInArrow(merge_runs, "file string, radix long, totals binary")
    return (merged.withColumn("radixes", F.lit(1 << radix_bits))
            .groupBy("file").applyInArrow(add_up, RESULT))
