"""Byte-pair encoding and decoding of whole texts with a public word-end vocabulary.

Texts are normalised and cut into words as the vocabulary's own file says; the
distinct words of a batch are then merged together in numpy. All their symbols
lie in one flat array. Each round looks up the rank of every neighbouring pair
by binary search over the sorted pair keys and merges, in every word, its
pair of lowest rank.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.text import slices, unused_name, with_struct

VOCABULARY = "word_bpe_49k.json"
#: Words that one Python worker remembers; it starts anew beyond that.
REMEMBERED_WORDS = 300_000
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte: itself, or the next free one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(b if b in visible else next(free)) for b in range(256)]


def spelled_out(pattern: str) -> re.Pattern:
    """The pattern for texts within U+FFFF, its Unicode classes written as ranges: `re` matches these twice as fast as `regex` does classes."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        runs = [(m[0][0], m[0][-1]) for m in regex.finditer(f"[{name}]+", every)]
        pattern = pattern.replace(name, "".join(f"{re.escape(a)}-{re.escape(b)}" for a, b in runs))
    return re.compile(pattern)


class WordBpe:
    """Encoder and decoder for one vocabulary file of the `tokenizers` format with a word-end suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.tokens = {i: token for token, i in vocab.items()} | {a["id"]: a["content"] for a in spec["added_tokens"]}
        self.special = {a["content"]: a["id"] for a in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern, self.basic_pattern = regex.compile(split), spelled_out(split)
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols])
        self.last = np.array([vocab[s + suffix] for s in symbols])
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, pairs[:, 2]
        # The first merge that uses each merge's result: if it is a later one, all places of a pair can be merged at once.
        first_use = np.full(max(self.tokens) + 1, len(pairs))
        np.minimum.at(first_use, pairs[:, :2].ravel(), np.repeat(np.arange(len(pairs)), 2))
        self.at_once = first_use[self.made] > np.arange(len(pairs))
        self.known: dict[str, bytes] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; NO_RANK where no merge joins them."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all (not empty) words, one after another, and where each word's begin and end."""
        lengths = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols, word = self.inner[raw], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        # The rank of a symbol with its right neighbour; the last of a word has none.
        ranks = np.append(self.pair_ranks(symbols[:-1], symbols[1:]), NO_RANK)
        ranks[ends] = NO_RANK
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(symbols))))
            ready = lowest == NO_RANK
            done.append((word[ready], symbols[ready]))
            chosen = np.flatnonzero((ranks == lowest) & ~ready)
            if not len(chosen):
                break
            # Of overlapping places (a a a) every other one counts, from the left.
            run = np.append(True, np.diff(chosen) > 1)
            place_in_run = np.arange(len(chosen)) - np.flatnonzero(run)[np.cumsum(run) - 1]
            first = np.append(True, np.diff(word[chosen]) > 0)
            chosen = chosen[(place_in_run % 2 == 0) & (self.at_once[ranks[chosen]] | first)]
            symbols[chosen] = self.made[ranks[chosen]]
            changed = np.zeros(len(symbols), bool)
            changed[chosen] = changed[np.maximum(chosen, 1) - 1] = True
            ranks[chosen] = ranks[chosen + 1]
            keep = ~ready
            keep[chosen + 1] = False
            symbols, word, ranks, changed = symbols[keep], word[keep], ranks[keep], changed[keep]
            again = np.flatnonzero(changed[:-1] & (word[:-1] == word[1:]))
            ranks[again] = self.pair_ranks(symbols[again], symbols[again + 1])
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.searchsorted(word[order], np.arange(len(words) + 1))

    def cut(self, text: str) -> list[str]:
        """The words and special tokens of a text, in order."""
        out: list[str] = []
        for i, piece in enumerate(self.special_pattern.split(text)):
            if i % 2:
                out.append(piece)
            elif piece:
                # Lower-casing goes character by character, so a final sigma is like any other.
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                out += (self.basic_pattern if max(piece) <= "\uffff" else self.word_pattern).findall(piece)
        return out

    def learn(self, words: set[str]) -> None:
        """Remember the ids of these words, as little-endian unsigned 32-bit integers."""
        self.known |= {w: np.array(self.special[w], "<u4").tobytes() for w in words & self.special.keys()}
        if plain := list(words - self.special.keys()):
            ids, bounds = self.merge([w.encode() for w in plain])
            data, bounds = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
            self.known |= {w: data[a:b] for w, a, b in zip(plain, bounds, bounds[1:], strict=False)}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers; null counts as empty."""
        cut = [self.cut(text or "") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        self.learn(set().union(*cut) - self.known.keys())
        for words in cut:
            yield b"".join(map(self.known.__getitem__, words))

    def decode(self, ids) -> str:
        """The tokens of these ids with blanks between them, as a file without a decoder of its own asks."""
        return " ".join(map(self.tokens.__getitem__, np.asarray(ids).tolist()))


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> WordBpe:
    return WordBpe(path)


def encoded(texts: pa.Array, path: str) -> Iterator[tuple[bytes, str]]:
    """The encoding of each text, worked through a few megabytes at a time."""
    for part in slices(texts):
        for ids in tokenizer(path).encode(texts.slice(part.first, part.rows).to_pylist()):
            yield ids, tokenizer(path).decode(np.frombuffer(ids, "<u4"))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(docs: DataFrame, text: str = "text", path: str | None = None) -> tuple[DataFrame, str]:
    """Every row of docs with one more struct column, whose name is returned too: ids (array<int>) and decoded.

    A null or empty text has no ids and decodes to an empty text. The
    vocabulary file must lie at `path` on every executor; by default it is the
    one in the folder that TOKENIZER_DIR names.
    """
    path, name = path or vocabulary_path(), unused_name(docs, "tokens")
    fields = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def find(texts: pa.Array) -> list:
        found = list(encoded(texts, path))
        offsets = np.cumsum([0, *(len(ids) // 4 for ids, _ in found)])
        ids = np.frombuffer(b"".join([ids for ids, _ in found]), "<i4")
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())), [t for _, t in found]]

    return with_struct(docs, text, name, fields, find), name


def token_digests(docs: DataFrame, text: str = "text", path: str | None = None) -> tuple[DataFrame, str]:
    """As `encode`, with n_tokens, ids_sha256 and decoded_sha256 in place of the ids and texts themselves."""
    path, name = path or vocabulary_path(), unused_name(docs, "tokens")
    fields = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])

    def find(texts: pa.Array) -> list:
        rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(t.encode()).hexdigest()) for ids, t in encoded(texts, path)]
        return [list(column) for column in zip(*rows, strict=True)] if rows else [[], [], []]

    return with_struct(docs, text, name, fields, find), name


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the encoding and decoding of every document of the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found, name = token_digests(docs)
    return found.select("doc_id", F.col(f"{name}.*"))
