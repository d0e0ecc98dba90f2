"""Operators on words of whole texts, against brute force and the tokenizer libraries. All texts are made up for the tests."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from obsflow.llm import alignment, jobs, phrases, pieces, ranking, words, wordtokens
from obsflow.session import workspace

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = ["", None, " ", "a", "a b", "  a  b ", "x\ny\n\n z", "\n", "é  ñ b c  d", "▁a b", "a▁b", "<|endoftext|> <s> </s> <0x41>", "\ta\tb",
       "it's I'll 'x don't", "a\r\nb", "日本語 テスト　です。 x", "😀 👍🏽 a", "\x00 a", "a\x1cb \x85 c", "word." * 50, " lead",
       "trail ", "x" * 3000, "a ́b", "１２ 3 4,5 ½", "ALİ, gel BELGESİ.", "<|ENDOFTEXT|>"]


def terms(text):
    return TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def table(spark, rows, key="doc_id"):
    return spark.createDataFrame(rows, f"{key} long, text string").repartition(3)


@pytest.mark.parametrize("hashes", [None, "equal"])
def test_word_ids_equal_the_library(monkeypatch, hashes):
    path = wordtokens.tokenizer_path()
    letters = [chr(c) for c in range(0x20, 0x2000) if chr(c).isalpha()]
    texts = ODD + ["; ".join(f"{x}. q{x}, {x}{x}.{x}" for x in letters[i:i + 50]) for i in range(0, len(letters), 50)]
    if hashes:  # different words with one hash are told apart by their bytes
        monkeypatch.setattr(words, "word_hashes", lambda data, start, end: np.full(len(start), 7, np.uint64))
        texts = texts[:30]
    encoder = wordtokens.WordTokens(path)
    library = Tokenizer.from_file(path)
    for _ in range(2):  # the second time from the table
        ids, cuts = encoder.encode(*wordtokens.text_bytes(pa.array(texts, pa.string())))
        for text, a, b in zip(texts, cuts, cuts[1:]):
            assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def aligned(docs):
    """Links and counts by walking along both token lists."""
    first = Tokenizer.from_file(alignment.byte_tokenizer_path())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    letters, names = alignment.byte_letters(), {i: t for t, i in first.get_vocab().items()}

    def piece(i):
        text = second.id_to_piece(i)
        return bytes([int(text[3:-1], 16)]) if second.is_byte(i) else text.replace("▁", " ").encode()

    found, counts = [], Counter()
    for doc_id, text in docs:
        a = [(i, bytes(letters[c] for c in names[i])) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, piece(i)) for i in second.encode(text)] if text else []
        if not text or {b"".join(x for _, x in side) for side in (a, b)} != {(" " + text).encode()}:
            found.append((doc_id, [], [], [], []))
            continue
        links, groups, group, i, j, end_a, end_b = [], [], ([a[0][0]], [b[0][0]]), 0, 0, len(a[0][1]), len(b[0][1])
        while True:
            links.append((b[j][0], a[i][0]))
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a and step_b:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = ([], [])
            i, j = i + step_a, j + step_b
            if i == len(a):
                break
            if step_a:
                end_a += len(a[i][1])
                group[0].append(a[i][0])
            if step_b:
                end_b += len(b[j][1])
                group[1].append(b[j][0])
        counts.update(links)
        found.append((doc_id, a, b, groups, links))
    best = defaultdict(int)
    for (b, _), n in counts.items():
        best[b] = max(best[b], n)
    return Counter((i, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[0]] for x in links),
                    sum(counts[x] for x in links), sha256(";".join(groups).encode()).hexdigest() if groups else "")
                   for i, a, b, groups, links in found)


def test_alignment_matches_brute_force(spark):
    docs = [*enumerate(ODD), (None, "again a word"), (3, "again a")]
    paths = alignment.byte_tokenizer_path(), pieces.model_path()
    got = alignment.align_tokens(spark, table(spark, docs).withColumn("radix", F.lit(1)),
                                 workspace(spark, "test-alignment"), *paths)
    assert Counter(map(tuple, got.collect())) == aligned(docs)


def test_spills_and_merges_keep_all_counts(spark):
    docs = [(i, f"{text} {i}") for i in range(3) for text in ODD if text]
    folder, paths = workspace(spark, "test-spills"), (alignment.byte_tokenizer_path(), pieces.model_path())
    alignment.write_runs(table(spark, docs), folder, *paths, radix_bits=3, links_per_spill=100)
    assert spark.read.parquet(f"{folder}/runs").select("file").distinct().count() >= 3
    got = alignment.align_tokens(spark, table(spark, docs), workspace(spark, "test-spills"), *paths, radix_bits=3)
    assert Counter(map(tuple, got.collect())) == aligned(docs)


DOCS = [(0, "a b c d e f g h i j k l"), (1, "x a b c. D e-f g h I j"), (2, "a b c d e f g h i"), (3, "j k"), (4, None), (5, ""),
        (6, "ÉT é né one two"), (None, "a b c d e f g h i j"), (6, "one two"), (7, "a b x c d e f g h i j"), (8, "one two " * 40)]
ITEMS = [(1, "a b c d e f g h i j"), (2, "one two"), (10, "two"), (3, None), (4, "..."), (None, "one two"), (2, "né one"), (10, "two"),
         (5, "k l m")]


def test_passages_match_brute_force(spark):
    windows = defaultdict(set)
    for item, text in ITEMS:
        own = terms(text)
        for i in range(max(len(own) - 10, 0) + 1 if own else 0):
            windows[tuple(own[i:i + 10])].add("" if item is None else str(item))
    want = Counter()
    for doc_id, text in DOCS:
        own = terms(text)
        found = [(i, w) for w in windows for i in range(len(own)) if tuple(own[i:i + len(w)]) == w]
        items = tuple(sorted(set().union(*(windows[w] for _, w in found))))
        want[doc_id, len(own), len({j for i, w in found for j in range(i, i + len(w))}), items] += 1
    got = phrases.find_passages(spark, table(spark, DOCS), table(spark, ITEMS, "item_id"), workspace(spark, "test-passages"))
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got.collect()) == want


def test_passages_with_slop(spark):
    got = phrases.find_passages(spark, table(spark, DOCS), table(spark, ITEMS[:1], "item_id"), workspace(spark, "test-slop"), slop=1)
    near = {r.doc_id: (r.n_hit, r.n_near) for r in got.collect()}
    assert near[7] == (0, 11) and near[2] == (0, 0) and near[None] == (10, 10)


@pytest.mark.parametrize("k, cells", [(3, ranking.CELLS), (50, 1)])
def test_ranking_matches_brute_force(spark, k, cells):
    docs = DOCS + [(100 + i, " ".join("abcdefghij"[j] for j in range(10) if i >> j & 1)) for i in range(300)]
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_words = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    own = defaultdict(set)
    for item, text in ITEMS:
        own[item].update(terms(text))
    want = set()
    for item, wanted in own.items():
        scores = []
        for doc_id, c in counted:
            length = 50 + 50 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length))
                        for t in wanted if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        want |= {(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)}
    got = ranking.search(spark, table(spark, docs), table(spark, ITEMS, "item_id"), workspace(spark, "test-ranking"), k, cells)
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_empty_tables(spark):
    none, items = table(spark, []), table(spark, ITEMS, "item_id")
    paths = alignment.byte_tokenizer_path(), pieces.model_path()
    assert not alignment.align_tokens(spark, none, workspace(spark, "none"), *paths).collect()
    assert not phrases.find_passages(spark, none, items, workspace(spark, "none")).collect()
    assert not ranking.search(spark, none, items, workspace(spark, "none")).collect()
    no_items = table(spark, [], "item_id")
    assert {r.n_hit for r in phrases.find_passages(spark, table(spark, DOCS), no_items, workspace(spark, "none")).collect()} == {0}
    assert not ranking.search(spark, table(spark, DOCS), no_items, workspace(spark, "none")).collect()


def test_digests_of_a_folder(spark, data_root):
    """The functions over a data folder return checksums of what the libraries give."""
    folder = f"{data_root}/sf0.001"
    docs = {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()}
    library, start = Tokenizer.from_file(wordtokens.tokenizer_path()), 0
    got = {r.doc_id: r for r in jobs.token_file_digests(spark, folder).collect()}
    for doc_id in sorted(docs):
        ids = np.array([*library.encode(docs[doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[doc_id]) == (doc_id, start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    for row in jobs.piece_digests(spark, folder).collect():
        ids = model.encode(docs[row.doc_id], add_bos=True, add_eos=True)
        assert tuple(row)[1:] == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(model.decode(ids).encode()).hexdigest())
    leaks = jobs.contaminated_documents(spark, folder).collect()
    assert len(leaks) == len(docs) and all(r.contaminated == (r.n_hit > 0) == (r.n_items > 0) for r in leaks)
