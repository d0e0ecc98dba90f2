"""Exact ids of a word-level tokenizer at the cost of a table lookup for words seen before."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from obsflow.llm.texts import LOWER, SPACES, text_bytes
from obsflow.llm.words import WordTable, word_spans

TOKENIZER_FILE = "word_bpe_49k.json"
#: The rules under which a text's ids are those of its words: white space parts words, letters and marks are apart.
NORMALIZER = ["NFC", {"Regex": r"\s+"}, "Lowercase"]
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Class of each byte: 0 for white space.
PRINTED = np.array([byte not in SPACES for byte in range(256)], np.uint8)
LETTERS = np.array([chr(byte).isascii() and chr(byte).isalpha() for byte in range(256)])
MARKS = np.array([chr(byte) in ".," for byte in range(256)])
#: Distinct words that a worker remembers; more of them take memory and save little time.
KEPT_WORDS = 400_000


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordTokens:
    """Encodes texts with a tokenizer that never joins text across white space.

    Texts are cut at ASCII white space, and between an ASCII letter and a full stop or comma, where the tokenizer
    always parts them. The tokenizers library encodes each distinct word once, so the ids equal those of the whole text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        rules = json.loads(self.library.to_str())
        steps = [step.get("pattern", step["type"]) for step in (rules["normalizer"] or {}).get("normalizers", [])]
        split = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern")
        if steps != NORMALIZER or split != {"Regex": PATTERN} or rules["post_processor"]:
            raise ValueError("only tokenizers that lower-case texts and cut them into words and marks are supported")
        self.ends = np.zeros(self.library.get_vocab_size(), bool)  # ids of pieces that end a word
        for piece, i in self.library.get_vocab().items():
            self.ends[i] = piece.endswith("</w>")
        self.table = WordTable(self.encode_words, [np.uint32], limit=KEPT_WORDS)

    def encode_words(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of distinct words. Those of ASCII letters go to the library many at once, as one text, which is faster."""
        plain = np.array([word.isascii() and word.isalpha() for word in words], bool)
        some = [word for word, x in zip(words, plain) if x]
        lines = [" ".join(some[i:i + 64]) for i in range(0, len(some), 64)]
        other = [word for word, x in zip(words, plain) if not x]
        found = self.library.encode_batch_fast(lines + other, add_special_tokens=False)
        joined = np.array([i for line in found[:len(lines)] for i in line.ids], np.uint32)
        length = np.empty(len(words), np.int64)
        length[plain] = np.diff(np.flatnonzero(self.ends[joined]), prepend=-1)
        length[~plain] = [len(x.ids) for x in found[len(lines):]]
        from_lines = np.repeat(plain, length)
        ids = np.empty(len(from_lines), np.uint32)
        ids[from_lines] = joined
        ids[~from_lines] = [i for x in found[len(lines):] for i in x.ids]
        return [(ids, length)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in ``data``, and the offsets at which each text's ids begin and end."""
        if b"<|" not in data.tobytes():  # such strings can be special tokens, which capital letters are not
            data = LOWER[data]
        start, end, row = word_spans(data, offsets, PRINTED)
        cut = np.flatnonzero(MARKS[data[1:]] & LETTERS[data[:-1]]) + 1
        cut = cut[~np.isin(cut, offsets, assume_unique=False)]
        start = np.sort(np.concatenate([start, cut]))
        end = np.sort(np.concatenate([end, cut]))
        rows = self.table.rows(data, start, end)
        ids = self.table.columns[0]
        before = np.concatenate([[0], np.cumsum(ids.length(rows))])
        return ids.take(rows), before[np.searchsorted(start, offsets)]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One encoder for each Python worker, kept between its tasks."""
    return WordTokens(path)


def encode_column(path: str, column: pa.Array, end_id: int) -> list[bytes]:
    """Ids of each text (null: empty) with the end id after them, as little-endian unsigned 32-bit integers."""
    ids, cuts = word_tokens(path).encode(*text_bytes(column))
    data, end = ids.astype("<u4").tobytes(), np.array([end_id], "<u4").tobytes()
    cuts = (4 * cuts).tolist()
    return [data[a:b] + end for a, b in zip(cuts, cuts[1:])]
