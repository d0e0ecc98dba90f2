"""SentencePiece encoding and decoding for merge-type vocabularies.

Adjacent symbols whose union is a piece wait in an agenda ordered by score; the
best pair merges first, the leftmost of equals, until none is left. No piece
holds a space after another character, so texts are cut before each run of
spaces and a distinct segment is encoded once. New segments of every Arrow
batch are checked against the sentencepiece library.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from obsflow.llm.texts import text_udf

MODEL_FILE = "piece_bpe_32k.model"
CACHED_SEGMENTS = 400_000
CACHED_LENGTH = 64
SEGMENT = re.compile(" *[^ ]+| +")
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: The library shows each byte of an incomplete character as one replacement character.
codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


def model_path(folder: str | None = None) -> str:
    """The model's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Pieces:
    """Encoder and decoder of one model without text normalization."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        spec, pieces = model.normalizer_spec, model.pieces
        if (model.trainer_spec.model_type != 2 or spec.precompiled_charsmap or spec.remove_extra_whitespaces
                or not spec.add_dummy_prefix or any("▁" in p.piece.lstrip("▁") for p in pieces)
                or any(p.type not in (NORMAL, UNKNOWN, CONTROL, BYTE) for p in pieces)):
            raise ValueError("only merge-type models with plain pieces and no normalization are supported")
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        self.scores = {p.piece.replace("▁", " "): (-p.score, i) for i, p in enumerate(pieces) if p.type == NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(pieces) if p.type == BYTE}
        self.unknown = self.library.unk_id()
        text = {NORMAL: lambda p: p.replace("▁", " ").encode(), CONTROL: lambda p: b"",
                UNKNOWN: lambda p: model.trainer_spec.unk_surface.encode(),
                BYTE: lambda p: bytes([int(p[1:-1], 16)])}
        self.texts = [text[p.type](p.piece) for p in pieces]
        self.known: dict[str, bytes] = {}

    def merge(self, segment: str) -> list[int]:
        """Ids of one segment: merge the best-scored adjacent pair until no pair is a piece."""
        scores, symbols, n = self.scores, list(segment), len(segment)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(scores[pair][0], i, pair) for i in range(n - 1) if (pair := segment[i:i + 2]) in scores]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= n or symbols[i] + symbols[j] != pair:
                continue  # one of the two has merged with another symbol meanwhile
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (pair := symbols[i] + symbols[k]) in scores:
                    heapq.heappush(agenda, (scores[pair][0], i, pair))
            if (h := before[i]) >= 0 and (pair := symbols[h] + symbols[i]) in scores:
                heapq.heappush(agenda, (scores[pair][0], h, pair))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in scores:
                ids.append(scores[symbol][1])
            else:
                ids += [self.bytes.get(b, self.unknown) for b in symbol.encode()] if self.bytes else [self.unknown]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with begin and end ids, as little-endian unsigned 32-bit integers."""
        segments = [SEGMENT.findall(" " + text.replace("▁", " ")) if text else [] for text in texts]
        if len(self.known) > CACHED_SEGMENTS:
            self.known.clear()
        new = list(set().union(*segments) - self.known.keys())
        # The library puts the first space itself.
        for segment, expected in zip(new, self.library.encode([s[1:] if s[0] == " " and len(s) > 1 else s for s in new], num_threads=1)):
            ids = self.merge(segment)
            if ids != expected and len(segment) > 1:
                raise ValueError(f"the sentencepiece library encodes {segment!r} otherwise")
            self.known[segment] = np.array(ids, "<u4").tobytes()
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        ids = [begin + b"".join(map(self.known.__getitem__, row)) + end for row in segments]
        for segment in new:
            if len(segment) > CACHED_LENGTH:
                del self.known[segment]
        return ids

    def decode(self, ids: bytes) -> str:
        """Text of little-endian unsigned 32-bit ids; the space put before the text is taken off again."""
        text = b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "each_byte")


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    """One encoder for each Python worker, kept between its tasks."""
    return Pieces(path)


def _encode(model: str, column: pa.Array) -> pa.Array:
    return pa.array(pieces(model).encode([x or "" for x in column.to_pylist()]), pa.binary())


def _decode(model: str, column: pa.Array) -> pa.Array:
    return pa.array([None if x is None else pieces(model).decode(x) for x in column.to_pylist()], pa.string())


def encode_pieces(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: each text (null: empty) encoded with begin and end ids, unsigned 32-bit, little-endian.

    Rows that repeat are each encoded, and an empty table stays empty.
    """
    return docs.withColumn(ids, text_udf(lambda column: _encode(model, column), "binary")(F.col(text)))


def decode_pieces(encoded: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the ids of each row decoded; null ids give null."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield _decode(model, column)

    return encoded.withColumn(text, F.arrow_udf(run, "string")(F.col(ids)))


def recode_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``ids`` and ``decoded`` as ``encode_pieces`` and ``decode_pieces`` do, with one Python worker for both."""

    def recode(column: pa.Array) -> pa.Array:
        ids = _encode(model, column)
        return pa.StructArray.from_arrays([ids, _decode(model, ids)], ["ids", "decoded"])

    both = text_udf(recode, "ids binary, decoded string")(F.col(text))
    return docs.select("*", F.inline(F.array(both)).alias("ids", "decoded"))
