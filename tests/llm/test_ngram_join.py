import random

import pytest

from meterflow.llm import ngram_join
from meterflow.llm.linking import components
from tests.llm.rows import SCHEMA, documents


def brute_force(rows, size, percent):
    sets = {}
    for key, _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    component = {key: key for key in sets}

    def root(x):
        while component[x] != x:
            x = component[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {(key, len(sets[key]), root(key)) for key in sets}


@pytest.mark.parametrize(("size", "percent", "block"), [(4, 85, 2_000_000), (5, 80, 2_000_000), (4, 85, 1_000)])
def test_components_match_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block)
    docs = spark.createDataFrame(documents(), SCHEMA)
    found = ngram_join.similar_documents(docs, size=size, percent=percent)
    assert {tuple(r) for r in found.collect()} == brute_force(documents(), size, percent)


def test_null_keys_repeated_rows_and_clashing_names(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (None, "a b c d e f", "y"), (2, "a b c d e f", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    found = ngram_join.similar_documents(docs)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 2, None)]


def test_empty_table(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = documents()
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "source", "text"]
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in brute_force(rows, 5, 80)}


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(4)
    chain = list(range(200))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:], strict=False)) + [(1000 + i, 1000) for i in range(300)] + [(5000, 5000)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in chain} | {1000 + i: 1000 for i in range(300)}
