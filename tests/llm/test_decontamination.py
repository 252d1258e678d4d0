import pickle
import re

from meterflow.llm import decontamination
from tests.llm.rows import SCHEMA, documents, sentence

PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(PATTERN, "".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        other = words(item_text)
        size = min(10, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if other else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(own), sorted(hit), sorted(found)


def items():
    return [(3, sentence(1, 30)), (20, sentence(100, 14)), (100, "Two, WORDS!"), (4, ""), (5, None), (None, "one"), (7, sentence(101, 12)), (7, sentence(101, 12))]


def test_hits_match_brute_force_in_one_and_many_blocks(spark):
    rows = documents() + [(900, "x", "so <b>two</b> -- words; and Two.Words"), (901, "x", "two")]
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items(), "item_id long, text string")
    known = [(i, t) for i, t in items() if i is not None]
    expected = {key: brute_force(text, known) for key, _, text in rows}
    for block_bytes in (1 << 20, 50):
        found, name = decontamination.find_passages(docs, benchmark, block_bytes=block_bytes)
        assert found.columns == [*docs.columns, name]
        assert {r.doc_id: (r[name].n_words, r[name].words, r[name]["items"]) for r in found.collect()} == expected


def test_sent_table_is_a_small_multiple_of_the_items(spark):
    texts = [sentence(i, 500) for i in range(200)]
    sent = pickle.dumps(decontamination.Windows([(str(i), text) for i, text in enumerate(texts)], 10))
    assert len(sent) < 6 * sum(len(text.encode()) for text in texts)


def test_passages_are_cut_and_clean_documents_stay(spark):
    passage = sentence(7, 12)
    rows = [(1, f"Before, é {passage.upper().replace('É', 'é').replace('Ó', 'ó')}! after", 0), (2, passage, 0), (3, "clean text", 10), (4, None, None), (5, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = {r.doc_id: (r.text, r.n_chars) for r in decontamination.remove_passages(docs, benchmark).collect()}
    assert kept == {1: ("Before, é ! after", 17), 3: ("clean text", 10), 4: (None, None), 5: ("", 0)}


def test_passages_are_cut_by_the_workers_that_find_them(spark):
    docs, benchmark = spark.createDataFrame(documents(), SCHEMA), spark.createDataFrame(items(), "item_id long, text string")
    one, many = (decontamination.remove_passages(docs, benchmark, block_bytes=b) for b in (1 << 20, 50))
    assert sorted(map(str, one.collect())) == sorted(map(str, many.collect()))
    assert [df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") for df in (one, many)] == [1, 1]


def test_empty_tables(spark):
    docs, none = spark.createDataFrame(documents(), SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert decontamination.remove_passages(docs, none).count() == len(documents())
    assert decontamination.remove_passages(docs.limit(0), none).count() == 0
