"""Token counts of texts, kept in a table by digest so that no text is encoded twice.

The table holds one count for each text digest, in a folder named by the digest
of the tokenizer file: another version of the file counts anew. Texts are joined
to it, the distinct ones it lacks are encoded and their counts appended. A run
that stops before it has appended loses nothing; two that append the same text
leave equal counts, of which one is read.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm.bpe import spelled_out
from meterflow.llm.text import slices, unused_name
from meterflow.storage import new_folder

TOKENIZER = "byte_bpe_50k.json"
#: How byte-level vocabularies cut a text into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
#: Words that one Python worker remembers; it starts anew beyond that.
REMEMBERED_WORDS = 300_000
STORED = "digest binary, tokens long"
#: Longer texts are encoded in parts of about this many characters.
PART = 1 << 18
#: Digests that more than one row in so many has are joined by broadcast; there can be no more of them than this.
SPREAD = 1000
#: A word begins with its blank, whatever stands before it, so the tokens of both sides stay as they are.
WORD_START = re.compile(r"(?<=\w) (?=[a-zA-Z])")


class Counter:
    """Token numbers of texts, from those of their words.

    Byte-level vocabularies never join bytes of two words, so the library
    encodes each word once and a text's number is the sum over its words.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        self.library = Tokenizer.from_file(path)
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.word, self.basic_word = regex.compile(WORD), spelled_out(WORD)
        self.known: dict[str, int] = {}

    def words(self, text: str) -> list[str]:
        """The words and special tokens of a text; blanks belong to the word behind them."""
        out: list[str] = []
        for i, piece in enumerate(self.special.split(text)):
            if i % 2:
                out.append(piece)
            elif piece:
                out += (self.basic_word if max(piece) <= "\uffff" else self.word).findall(piece)
        return out

    def number(self, text: str) -> int:
        """How many tokens the text has, without any that mark its beginning or end."""
        total = 0
        for part in parts(text):
            words = self.words(part)
            if new := [w for w in set(words) if w not in self.known]:
                if len(self.known) > REMEMBERED_WORDS:
                    self.known, new = {}, list(set(words))
                found = self.library.encode_batch_fast(new, add_special_tokens=False)
                self.known.update(zip(new, map(len, found), strict=True))
            total += sum(map(self.known.__getitem__, words))
        return total


def parts(text: str) -> Iterator[str]:
    """The text, cut between words into parts that can be encoded by themselves."""
    start = 0
    while len(text) - start > PART and (cut := WORD_START.search(text, start + PART)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@functools.lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    return Counter(path)


def version(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def stored_counts(spark: SparkSession, table: str) -> DataFrame:
    """One count for each digest in the table; none where nothing has been stored yet."""
    try:
        stored = spark.read.schema(STORED).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], STORED)
    return stored.groupBy("digest").agg(F.max("tokens").alias("tokens"))


def add_missing(texts: DataFrame, table: str, path: str) -> None:
    """Encode every distinct text of (digest, text) that the table lacks, and append its count."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                values = batch.column(1).slice(part.first, part.rows).to_pylist()
                counts = pa.array(map(counter(path).number, values), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows), counts], names=["digest", "tokens"])

    # Copies are dropped within each task first, so that only one of them from each is shuffled.
    distinct = texts.dropDuplicates(["digest"])
    missing = distinct.join(stored_counts(texts.sparkSession, table), "digest", "left_anti")
    missing.select("digest", "text").mapInArrow(encode, STORED).write.mode("append").parquet(table)


def with_token_counts(docs: DataFrame, cache: str, text: str = "text", path: str | None = None) -> tuple[DataFrame, str]:
    """Every row of docs, its text replaced by a struct column, whose name is returned too: n_bytes and n_tokens.

    `cache` is the folder of the stored counts. A null text counts as empty: no
    bytes, no tokens. Strings of special tokens inside a text count as the
    tokenizer file says. The file must lie at `path` on every machine; by default
    it is the one in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    table = os.path.join(cache, version(path))
    content = F.coalesce(text, F.lit(""))
    digest = F.unhex(F.sha2(content, 256))
    add_missing(docs.select(digest.alias("digest"), content.alias("text")), table, path)

    name, key, common = unused_name(docs, "counts"), unused_name(docs, "digest"), unused_name(docs, "common")
    stored = stored_counts(docs.sparkSession, table)
    kept = [c for c in docs.columns if c != text]
    rows = docs.select(*kept, F.octet_length(content).cast("long").alias(name), digest.alias(key))
    # A text with very many copies would gather them in one task: its count is broadcast, and its rows are spread.
    copies = docs.groupBy(digest.alias("digest")).agg(F.count("*").alias("copies"))
    often = copies.where(F.col("copies") > F.lit(docs.count() / SPREAD)).join(stored, "digest").select(F.col("digest").alias(key), F.col("tokens").alias(common))
    rows = rows.join(F.broadcast(often), key, "left")
    rows = rows.withColumn(key, F.when(F.col(common).isNull(), F.col(key)).otherwise(F.encode(F.xxhash64(*kept).cast("string"), "utf-8")))
    counted = rows.join(stored.withColumnRenamed("digest", key), key, "left")
    both = F.struct(F.col(name).alias("n_bytes"), F.coalesce(common, "tokens").alias("n_tokens"))
    return counted.select(*kept, both.alias(name)), name


def document_token_counts(spark: SparkSession, folder: str, most: int = 1024) -> DataFrame:
    """Bytes and tokens of every document of the documents table, and whether it is longer than `most` tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted, name = with_token_counts(docs, new_folder(spark, "token_counts"))
    return counted.select("doc_id", f"{name}.*", (F.col(f"{name}.n_tokens") > most).alias("over_limit"))
