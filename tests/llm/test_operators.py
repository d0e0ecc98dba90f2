"""Operators for training data against brute force on small rows made up for the tests."""

import io
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from obsflow.llm import (bagminhash, chains, maxscore, packing, pieces, polytope, resampling, suffixes, tokenfiles, warc,
                         wordtokens)
from obsflow.llm.texts import span_hashes, text_bytes
from obsflow.session import workspace

WORDS = "stars rise over the quiet dome while seeing improves, and a camera counts photons. Ünïted é it's 42".split(" ")


def made_up_texts(n=40, seed=1):
    """Invented prose with nulls, empty, odd and long texts, exact copies and near copies."""
    pick = random.Random(seed)
    texts = [" ".join(pick.choices(WORDS, k=pick.randint(5, 80))) + str(pick.random()) for _ in range(n)]
    long = " ".join(f"{w}{i}" for i, w in enumerate(pick.choices(WORDS, k=3000)))
    near = long.replace("1500", "changed")
    return [None, "", " ", "a\n\n b\t", "▁x  y ", "aaaa" * 60, *texts, texts[0], texts[0], long, near]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "extra") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def expected_ids(text, end):
    tokenizer = Tokenizer.from_file(wordtokens.tokenizer_path())
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_vocabulary_ids_are_counted_without_sorting(monkeypatch):
    ids = [np.array(x, "<u4").tobytes() for x in ([5, 7, 7, 300, 2], [7, 5, 2])]
    monkeypatch.setattr(tokenfiles, "COUNTED_IDS", 0, raising=False)
    expected = tokenfiles.pack_ids([1, None], ids)
    monkeypatch.undo()

    def refused(*args, **kwargs):
        raise AssertionError("ids were sorted")

    monkeypatch.setattr(np, "unique", refused)
    assert tokenfiles.pack_ids([1, None], ids) == expected


def test_token_files_round_trip(spark, docs):
    folder = workspace(spark, "test-ids")
    tokenfiles.write_token_files(docs, folder, wordtokens.tokenizer_path(), 2, ids_per_file=500)
    got = sorted(tokenfiles.read_token_files(spark, folder).collect())
    start = 0
    for row, (i, text) in zip(got, enumerate(made_up_texts()), strict=True):
        assert (row.doc_id, row.start, bytes(row.ids)) == (i, start, expected_ids(text, 2))
        start += len(row.ids) // 4


def test_wide_ranks_round_trip():
    ids = np.random.default_rng(0).integers(0, 2**32, 70_000, dtype=np.uint32)
    doc_ids, counts, back = tokenfiles.unpack_ids(io.BytesIO(b"".join(tokenfiles.pack_ids([None, 7], [ids.tobytes(), b""]))))
    assert (back == ids).all() and counts.tolist() == [70_000, 0] and doc_ids.tolist() == [tokenfiles.NO_ID, 7]


def test_encoder_forgets_words_before_they_fill_memory():
    """Made-up words of four letters, more than a worker may remember."""
    words = ["".join(letters) for letters in itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=4)][:420_000]
    encoder = wordtokens.WordTokens(wordtokens.tokenizer_path())
    for text in (" ".join(words), "quiet dome"):
        ids, _ = encoder.encode(*text_bytes(pa.array([text])))
    assert encoder.table.kept <= 400_000
    assert ids.tolist() + [1] == np.frombuffer(expected_ids("quiet dome", 1), "<u4").tolist()


def test_packing_holds_every_id_once(docs):
    rows = packing.pack(docs, wordtokens.tokenizer_path(), 1, window=256, pool=8).collect()
    parts, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(parts.get(r.doc_id, b""))
        parts[r.doc_id] = parts.get(r.doc_id, b"") + bytes(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert parts == {i: expected_ids(text, 1) for i, text in enumerate(made_up_texts())}
    for placed in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(placed)]).tolist()]
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 256
    assert sum(sum(n for _, n in s) < 256 for s in sequences.values()) <= 3  # one open window for each task


def test_closest_fill_matches_brute_force():
    pick = random.Random(3)
    for _ in range(50):
        lengths = [pick.randint(1, 30) for _ in range(9)]
        capacity = pick.randint(1, 90)
        best = max(s for s in (sum(x for i, x in enumerate(lengths) if k >> i & 1) for k in range(512)) if s <= capacity)
        chosen = packing.closest_fill(Counter(lengths), capacity)
        assert sum(k * v for k, v in chosen.items()) == best and not Counter(chosen) - Counter(lengths)


def test_pieces_match_the_library(docs):
    path = pieces.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = pieces.decode_pieces(pieces.encode_pieces(docs, path, ids="found"), path, ids="found").collect()
    texts = made_up_texts()
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.found, "<u4").tolist() == ids and row.decoded == library.decode(ids)


def test_archives_round_trip(spark):
    pages = [(1, "http://x/1", "same"), (9, "http://x/ 9", "same"), (3, None, None), (-4, "http://x", ""), (None, "u", "same")]
    pages += [(i, f"http://y/{i}", f"<p>page {i % 50}</p>" * 30) for i in range(100, 300)]
    folder = workspace(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        holder = max(i for i, _, h in pages if i is not None and (h or "") == (html or ""))
        row = got[page_id]
        assert row.payload_bytes == len(html or "")
        if page_id in (None, holder):
            assert (row.record_type, row.refers_to, row.payload) == ("response", None, (html or "").encode())
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", holder, None)


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "PACK_BYTES", 2000)
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", 2000)
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pack string")
    got = {r.doc_id: r for r in suffixes.remove_repeats(spark, rows).collect()}
    seen = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - suffixes.LENGTH + 1):
            if seen.setdefault(data[p:p + suffixes.LENGTH], i) < i:
                gone[p:p + suffixes.LENGTH] = True
        assert bytes(got[i].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), gone.sum())


def made_up_digits(seed: int, n: int) -> str:
    return "".join(map(str, np.random.default_rng(seed).integers(0, 10, n)))


def test_only_repeated_passages_are_sorted(monkeypatch):
    # Made-up texts: each has digits of its own around one common passage.
    common = " a passage that every one of these documents holds somewhere in it "
    texts = [made_up_digits(i, 60) + common + made_up_digits(i + 1000, 60) for i in range(300)]
    taken = []
    sort = suffixes.sort_suffixes
    monkeypatch.setattr(suffixes, "sort_suffixes", lambda *args: taken.append(len(args[-1])) or sort(*args))
    data, offsets = suffixes.text_bytes(pa.array(texts))
    holder = suffixes.first_holders(data, offsets, np.arange(300))
    assert holder[offsets[:-1] + 60].tolist() == [0] * 300
    assert sum(taken) < 1000  # of about 41,000 passages


def test_a_bucket_is_sorted_in_parts(monkeypatch):
    # Made-up texts of digits; two packs hold each.
    texts = [made_up_digits(i, 2000) for i in range(40)]
    packs = [suffixes.Pack(pa.RecordBatch.from_pydict({"doc_id": range(first, first + 40), "text": texts}), 1) for first in (0, 40)]
    rows = []
    for number, pack in enumerate(packs):
        pack.repeated(pa.StructArray.from_arrays(pack.piece_lists(), ["bucket", "pieces"]))
        _, *columns = pack.texts()
        rows.append(pa.table([pa.array([number]), *columns], ["pack", "first", "docs", "pieces", "lengths", "text"]))
    sizes = []
    find = suffixes.first_holders
    monkeypatch.setattr(suffixes, "SORTED_BYTES", 4000)
    monkeypatch.setattr(suffixes, "first_holders", lambda data, *rest: sizes.append(len(data)) or find(data, *rest))
    found = suffixes.find_holders(pa.concat_tables(rows))
    assert found["pack"].to_pylist() == [1]
    assert packs[1].removed(found.select(list(suffixes.FOUND)).to_struct_array().combine_chunks()).all()
    assert len(sizes) > 20 and max(sizes) < 10_000


def test_passages_with_one_hash(spark):
    # Made-up passages: 17 bytes differ so that the polynomial hashes agree.
    apart = [7, 3, 4, 6, -4, -3, 0, 0, 1, -4, -4, 6, -3, -5, -5, 2, 3]
    one = "sixteen letters " + "m" * 17 + "and a common end."
    two = one[:16] + "".join(chr(ord("m") + d) for d in apart) + one[33:]
    texts = [one, two, "y" + one, "z" + two]
    prefix = suffixes.prefix_hashes(np.frombuffer((one + two).encode(), np.uint8))
    assert len(set(span_hashes(prefix, np.array([0, 50]), np.array([50, 100])).tolist())) == 1
    data, offsets = suffixes.text_bytes(pa.array(texts))
    assert suffixes.first_holders(data, offsets, np.arange(4))[[0, 50, 101, 152]].tolist() == [0, 1, 0, 1]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: bytes(r.kept).decode() for r in suffixes.remove_repeats(spark, docs).collect()}
    assert got == {0: one, 1: two, 2: "y", 3: "z"}


def test_near_documents(spark, docs):
    got = {r.doc_id: (r.component_id, r.kept) for r in bagminhash.near_documents(spark, docs).collect()}
    n = len(made_up_texts())
    assert got[1] == (0, False) and got[n - 1] == (n - 2, False)
    assert got[n - 3] == got[n - 4] == (6, False) and got[7] == (7, True)


def test_edited_copies_match_brute_force(spark):
    pick = random.Random(3)
    source, texts = [f"w{pick.randint(0, 60)}" for _ in range(160)], []
    for n in range(50):  # made-up copies of one source, a few of them edited too much
        copy = list(source)
        for place in pick.sample(range(160), n % 12):
            copy[place] = f"w{pick.randint(0, 60)}"
        texts.append(" ".join(copy))
    held = [Counter(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(held):
        for j, b in enumerate(held[:i]):
            if (a & b).total() >= 0.8 * (a | b).total():
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(bagminhash.near_documents(spark, docs).select("doc_id", "component_id").collect())
    assert 1 < len(set(component)) < 40 and got == dict(enumerate(component))


def test_texts_that_share_a_doc_id(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, one), (5, one), (5, two), (6, three), (6, three + " end"), (7, two), (7, two), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id, r.kept) for r in bagminhash.near_documents(spark, docs).collect())
    assert got == Counter([(1, 1, True), (5, 1, False), (5, 5, True), (6, 6, True), (6, 6, False), (7, 5, False), (7, 5, False),
                           (None, None, True)])
    left = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(left) == 4 and {(1, one), (5, two), (None, one)} < set(left)


def test_parities_never_differ_more_than_texts():
    pick = random.Random(4)
    texts = [" ".join(pick.choices("abcd", k=pick.randint(0, 400))) for _ in range(40)]
    _, rows, hashes, counts = bagminhash.shingles(pa.array(texts))
    bits = np.unpackbits(bagminhash.parities(rows, hashes, counts, len(texts)).view(np.uint8), axis=1)
    held = [Counter(dict(zip(hashes[rows == i].tolist(), counts[rows == i].tolist()))) for i in range(len(texts))]
    for i in range(1, len(texts)):
        differ = (held[i] | held[i - 1]).total() - (held[i] & held[i - 1]).total()
        assert (bits[i] != bits[i - 1]).sum() <= differ


def test_signatures_estimate_weighted_similarity():
    left = " ".join(f"w{i}" for i in range(400))
    right = " ".join(f"w{i}" for i in range(300)) + " v" * 100
    a, b = pa.array([left] * 1), pa.array([right])
    true = bagminhash.similarity(a, b)[0]
    same = (bagminhash.signatures(a) == bagminhash.signatures(b)).mean()
    assert abs(same - true) < 0.2
    repeated = pa.array(["x " * 900, "x " * 1000])
    assert abs((np.diff(bagminhash.signatures(repeated), axis=0) == 0).mean() - 0.9) < 0.12


def test_near_vectors_and_top_k_match_brute_force(spark):
    random_ = np.random.default_rng(5)
    x = random_.normal(size=(120, 16))
    x[60:90] = x[:30] + random_.normal(size=(30, 16)) * 0.05
    x[90:95] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    exact = x.astype(np.float32).astype(float)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    got = {r.vec_id: r for r in polytope.near_vectors(vectors).collect()}
    assert [got[i].n_links for i in range(120)] == (linked.sum(1) - 1).tolist()
    assert all(got[i].component_id == got[i].vec_id and got[i].kept for i in (200, 201, 202, 203))
    whole = np.floor(256 * exact).astype(int)
    best = maxscore.top_k(vectors.where("vec_id % 50 = 0"), vectors.where("vec_id < 150"), 5).collect()
    for query in (0, 50, 100):
        scores = sorted((-int(whole[query] @ whole[i]), i) for i in range(120) if i != query)[:5]
        assert sorted((r.rank, -r.score, r.vec_id) for r in best if r.query_id == query) == [
            (n + 1, *pair) for n, pair in enumerate(scores)]


def test_top_k_without_positive_scores(spark, monkeypatch):
    monkeypatch.setattr(maxscore, "SHARD", 8)
    monkeypatch.setattr(maxscore, "LANES", 1)
    x = np.random.default_rng(6).integers(1, 9, (60, 4))
    x[::7] = 0
    ids = np.random.default_rng(7).permutation(60)
    vectors = spark.createDataFrame([(int(i), v.astype(float).tolist()) for i, v in zip(ids, x)], "vec_id long, embedding array<float>")
    asked = {100: [0, 0, 0, 0], 101: [-1, -2, -3, -4], 102: [3, -9, 2, -8]}
    queries = spark.createDataFrame([(i, [float(c) for c in q]) for i, q in asked.items()], vectors.schema)
    for k in (5, 20):
        best = maxscore.top_k(queries, vectors, k).collect()
        for query, q in asked.items():
            scores = sorted((-int(s), int(i)) for s, i in zip(256 * 256 * x @ q, ids))[:k]
            assert sorted((r.rank, -r.score, r.vec_id) for r in best if r.query_id == query) == [
                (n + 1, *pair) for n, pair in enumerate(scores)]


def test_classifiers_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    known = docs.join(labels, "doc_id")
    chain = chains.fit_chain(docs, labels.where("doc_id % 3 != 0"), ["toxic"])
    rows = known.where("doc_id % 3 = 0").select("toxic", chain.probabilities(known["text"])[0].alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == r.toxic for r in rows]) > 0.93
    chosen = {r.doc_id for r in resampling.resample(docs, labels.where("quality = 1 and doc_id % 3 != 0")).collect()}
    rows = known.where("doc_id % 3 = 0").select("doc_id", "quality").collect()
    assert np.mean([(r.doc_id in chosen) == r.quality for r in rows]) > 0.95


def test_top_threshold_is_the_kth_largest(spark):
    values = [-5, 3, 3, 1 << 40, -(1 << 50), 0, 70_000, 65_536]
    scores = spark.createDataFrame([(v,) for v in values], "v long")
    assert [resampling.top_threshold(scores, "v", k) for k in range(1, 9)] == sorted(values, reverse=True)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert suffixes.remove_repeats(spark, none).count() == 0
    assert bagminhash.near_documents(spark, none).count() == 0
    assert packing.pack(none, wordtokens.tokenizer_path(), 1).count() == 0
    assert resampling.resample(none, none).count() == 0
    folder = workspace(spark, "test-empty")
    tokenfiles.write_token_files(none, folder, wordtokens.tokenizer_path(), 2)
    assert tokenfiles.read_token_files(spark, folder).count() == 0
