import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from meterflow.llm import spelling


def near(a: str, b: str) -> bool:
    """One letter inserted, deleted or replaced, tried out at every place."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    linked = {w: [] for w in words}
    for a, b in itertools.combinations(words, 2):
        if near(a, b):
            linked[a].append(b)
            linked[b].append(a)
    best = {w: min(others, key=lambda o: (-words[o], o)) for w, others in linked.items() if others}
    forms = {w: b for w, b in best.items() if words[b] >= 2 * words[w]}
    out = {}
    for w in words:
        root = w
        while root in forms:
            root = forms[root]
        out[w] = (forms.get(w), root, words[w], len(linked[w]), words[forms[w]] if w in forms else None)
    return out


def found(df) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_near_words_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    """Words of few letters, so that most are near others, with grams from frequent to rare."""
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(900)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "strasse", "straße", "überzug", "uberzug"} | {"station" + "s" * i for i in range(6)}
    counts = {w: rng.choice([1, 3, 4, 8, 9, 20, 50, 100]) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    for frequent in (2, spelling.FREQUENT):
        monkeypatch.setattr(spelling, "FREQUENT", frequent)
        assert found(spelling.variants(table)) == expected(counts)


def test_words_of_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_AT_ONCE", 3)
    texts = ["Colour COLOUR, colour's", None, "", "color Éa éa x1y", "colour " * 50_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    got = Counter({r.word: r.n for r in spelling.word_counts(docs).collect()})
    assert got == {"colour": 50_003, "s": 1, "color": 1, "Éa": 1, "éa": 1, "x": 1, "y": 1}


def test_empty_table(spark):
    assert spelling.variants(spelling.word_counts(spark.createDataFrame([], "text string"))).count() == 0
    one = spark.createDataFrame([("alone", 5)], "word string, n long")
    assert found(spelling.variants(one)) == {"alone": (None, "alone", 5, 0, None)}
    assert spelling.near_words(one.select(F.col("word"))).count() == 0


def test_no_table_of_words_is_gathered_on_the_driver(spark):
    words = spark.createDataFrame([(w, 3 + i) for i, w in enumerate(("house", "horse", "mouse", "houses"))], "word string, n long")
    for found in (spelling.gram_index(words), spelling.variants(words)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
