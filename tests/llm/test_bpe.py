import random

import numpy as np
from tokenizers import Tokenizer

from meterflow.llm import bpe
from tests.llm.rows import SCHEMA, documents

ODD = [None, "", "  ", "it's I'LL", "<|endoftext|>a<|startoftext|>", "a\x1cb\x85c", "ΑΣ ΣΑΣ Σ", "İstanbul", "é", "x" * 3000, "１２3٣", "🙂🙂 a🙂", "​a‍b", "'S 'Ll", "ǅ ß ẞ"]


def test_ids_and_text_match_the_tokenizers_library(spark):
    rng = random.Random(2)
    alphabet = "abcdeéèüñßΣσςİı 'sStT\n\t 12<|>endoftextKẞİ²٠中あ\U0001f600́​"
    texts = ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60))) for _ in range(500)] + [t for _, _, t in documents()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "tokens")
    found, name = bpe.encode(docs)
    assert found.columns == ["tokens", "text", name] and name != "tokens"
    library = Tokenizer.from_file(bpe.vocabulary_path())
    for row in found.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row[name].ids == ids
        assert row[name].decoded == library.decode(ids, skip_special_tokens=False)


def test_words_forgotten_between_batches_are_learnt_again(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 2)
    coder = bpe.WordBpe(bpe.vocabulary_path())
    texts = ["one two three", "three two", None]
    first, second = list(coder.encode(texts)), list(coder.encode(texts))
    assert first == second and first[2] == b""
    assert coder.decode(np.frombuffer(first[1], "<u4")) == "three</w> two</w>"


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert bpe.encode(docs)[0].count() == 0 and bpe.token_digests(docs)[0].count() == 0
