import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from meterflow.llm import language_model
from tests.llm.rows import SCHEMA, documents, sentence


def test_base_scores_match_plain_counts_and_held_out_texts_gain(spark):
    rows = documents() + [(1000 + i, "x", sentence(2000 + i, 60)) for i in range(60)]
    found = language_model.score(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 7 == 2).collect()
    words = {key: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")), None] for key, _, text in rows}
    counts = Counter(w for key, own in words.items() if key % 7 != 2 for w in own)
    n, v = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for r in found:
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 7 == 2, len(own), sum(w in counts for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0 and (r.bits_per_byte is None) == (not dict((k, t) for k, _, t in rows)[r.doc_id])
    # Texts like the training ones are far more probable than letters at random.
    assert np.mean([r.bits_per_byte for r in found if r.held_out and r.doc_id >= 1000]) < 2.5


def test_word_order_counts_and_partitions_do_not(spark):
    # Words of two joined ones, so that two words in a row seldom occur in several texts.
    rows = [(i, "x", " ".join(map("".join, zip(sentence(i % 300, 80).split(), sentence(i % 300 + 1000, 80).split(), strict=True)))) for i in range(600)]
    rows += [(7 * i + 2, "copy", rows[i + 300][2]) for i in range(100, 140)]
    rows += [(7 * i + 2, "mixed", " ".join(random.Random(i).sample(rows[i + 300][2].split(" "), 80))) for i in range(200, 240)]
    docs = spark.createDataFrame(rows, SCHEMA)
    scores = [{r.doc_id: r.score for r in language_model.score(docs.where("doc_id < 600 or source <> 'x'").repartition(n), (F.col("source") != "x")).where("doc_id > 600").collect()} for n in (1, 5)]
    assert len(scores[0]) == 80 and all(math.isclose(scores[0][i], scores[1][i], rel_tol=1e-5) for i in scores[0])
    copies, mixed = ([scores[0][7 * i + 2] for i in range(a, a + 40)] for a in (100, 200))
    assert max(copies) < 0 and np.mean(copies) > 0.7 * np.mean(mixed)


def test_codes_and_spellings_are_probabilities(spark):
    docs = spark.createDataFrame([(i, "x", sentence(i, 50)) for i in range(50)], SCHEMA)
    model = language_model.counted(docs.select("text"))
    codes, context = np.arange(1 << language_model.CODE_BITS), np.full((language_model.RECENT, 1), 5 << language_model.CODE_BITS)
    for sure in (0.0, 0.5):
        weights = np.repeat(language_model.START[1][:, None], len(codes), axis=1).astype(np.float32)
        chance, *_ = model.read(codes, np.repeat(context, len(codes), axis=1), np.full(len(codes), 77), np.full(len(codes), sure), weights)
        assert math.isclose(chance.sum(), 1, rel_tol=1e-4)
    one_byte = [b"", *(bytes([b]) for b in range(256) if b != 0x20)]
    assert 0 < (10.0 ** language_model.spelling_log10(model.spelling, one_byte)).sum() < 1
    assert language_model.spelling_log10(model.spelling, [b"kari"])[0] > language_model.spelling_log10(model.spelling, [b"qxzw"])[0] + 2


def test_nothing_to_learn_from_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, "a b"), (2, None, None)], SCHEMA)
    assert all(r.n_known == 0 and r.score < 0 for r in language_model.score(docs, F.lit(True)).collect())
    assert language_model.score(docs.limit(0), F.lit(False)).count() == 0


def test_a_new_word_costs_little_more_than_a_word_seen_once():
    # The second spelling is so unlikely that its probability is rounded to 0.
    found = language_model.new_word_log10(np.array([-60.0, -np.inf, -1.0]), 1000)
    assert np.isfinite(found).all() and (found >= -math.log10(2000) - 1e-9).all() and found[2] > -1.31


def test_letters_that_words_share_are_looked_up_once(monkeypatch):
    asked = []
    slots = language_model.spelling_slots
    monkeypatch.setattr(language_model, "spelling_slots", lambda symbols: asked.append(len(symbols)) or slots(symbols))
    # Made-up words that differ in their first letter only.
    words, times = [bytes([b]) + b"ternational" for b in range(97, 123)], np.arange(1, 27)
    together, apart = (np.zeros((language_model.ORDERS, 2 << language_model.TABLE_BITS), np.uint32) for _ in range(2))
    language_model.count_spelling(together, words, times)
    assert sum(asked) == 4 * 26 + 9
    for word, n in zip(words, times, strict=True):
        language_model.count_spelling(apart, [word], np.array([n]))
    assert (together == apart).all() and together.sum(axis=1).tolist() == [8 * 13 * times.sum()] * language_model.ORDERS
