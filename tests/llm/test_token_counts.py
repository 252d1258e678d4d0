import os
import random

import pytest
from tokenizers import Tokenizer

from meterflow.llm import token_counts
from tests.llm.rows import SCHEMA, documents

ODD = ["<|endoftext|>", "a<|endoftext|> b", "it's  I'LL\n\n x", "\t", "🙂🙂 a🙂", "é é", "x" * 3000, " a", "a "]


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER))


def counts(docs, cache):
    found, name = token_counts.with_token_counts(docs, cache)
    return {r.doc_id: tuple(r[name]) for r in found.collect()}, name


def test_counts_match_the_library_and_no_text_is_encoded_twice(spark, scratch, monkeypatch):
    rows = documents() + [(1000 + i, None, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "counts")
    coder = library()
    want = {i: (len((t or "").encode()), len(coder.encode(t or "", add_special_tokens=False).ids)) for i, _, t in rows}
    got, name = counts(docs, scratch)
    assert got == want and name != "counts"
    distinct = len({t or "" for _, _, t in rows})
    assert spark.read.parquet(f"{scratch}/*").count() == distinct
    # Known texts come from the table, even with a tokenizer that can no longer count; a new one is appended.
    more = docs.union(spark.createDataFrame([(5000, None, "brand new")], SCHEMA))
    assert counts(more, scratch)[0] == want | {5000: (9, len(coder.encode("brand new", add_special_tokens=False).ids))}
    assert spark.read.parquet(f"{scratch}/*").count() == distinct + 1
    monkeypatch.setattr(token_counts, "counter", lambda path: 1 / 0)
    assert counts(docs, scratch)[0] == want


def test_counts_appended_twice_are_read_once(spark, scratch):
    docs = spark.createDataFrame([(1, "a", "one two"), (2, "b", "one two"), (2, "b", "one two")], SCHEMA)
    first, _ = counts(docs, scratch)
    (table,) = os.listdir(scratch)
    stored = spark.read.parquet(f"{scratch}/{table}")
    spark.createDataFrame(stored.collect(), stored.schema).write.mode("append").parquet(f"{scratch}/{table}")
    found, _ = token_counts.with_token_counts(docs, scratch)
    assert found.count() == 3 and counts(docs, scratch)[0] == first


@pytest.mark.parametrize("part, remembered", [(1 << 18, 300_000), (20, 5)])
def test_words_have_the_tokens_of_the_whole_text(monkeypatch, part, remembered):
    """In whole texts, and with texts cut into parts and words forgotten in between."""
    monkeypatch.setattr(token_counts, "PART", part)
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", remembered)
    rng, coder = random.Random(3), library()
    counter = token_counts.Counter(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER))
    pieces = ["word", " ", "  ", "\n", "é", "12", "'s", " a", "<|endoftext|>", "!", " I'll", "\x1c", "\x85", "٣", "\u3000", "中", "🙂", "e\u0301", "\u200b", "\xa0"]
    for _ in range(600):
        text = "".join(rng.choice(pieces) for _ in range(60))
        assert counter.number(text) == len(coder.encode(text, add_special_tokens=False).ids), repr(text)


def test_empty_table(spark, scratch):
    assert counts(spark.createDataFrame([], SCHEMA), scratch)[0] == {}
