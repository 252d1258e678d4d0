import re
from collections import Counter

import pyarrow as pa

from meterflow.llm import quality_rules
from tests.llm.rows import SCHEMA, documents


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(lines)


def test_measures_match_plain_python(spark):
    rows = documents() + [(900, "x", "a a a a a a a a\n\na # b\na # b\r\n a # b\n"), (901, "x", "día & noche\n" * 30), (902, "x", "\n\n")]
    judged, name = quality_rules.judge(spark.createDataFrame(rows, SCHEMA))
    found = {r.doc_id: tuple(r[name])[:6] for r in judged.collect()}
    assert found == {key: measures(text) for key, _, text in rows}


def test_host_verdicts_reach_their_documents(spark):
    good, bad = "every word of this text stands in it only one time here", "too short"
    rows = [(i, f"good{i % 20}", good) for i in range(400)] + [(1000 + i, "bad", bad if i % 10 else good) for i in range(200)]
    rows += [(5000, "tiny", bad), (5001, "tiny", good), (6000, None, good), (6001, None, None)]
    kept = {r.doc_id for r in quality_rules.keep_good_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {*range(400), 5001, 6000}


def test_symbols_repeated_lines_and_odd_word_lengths_fail_and_prose_stays(spark):
    """The junk in these texts is made up for the test."""
    prose = "every word of this text stands in it only one time here"
    rows = [(1, None, prose), (2, None, f"{prose}\nfirst\nfirst"), (3, None, f"{prose} & more"), (4, None, "Donaudampfschiff Gesellschaft sucht zum nächsten Frühjahr mehrere erfahrene Kapitäne für Flussfahrten")]
    junk = [(10, None, " ".join(f"{w}###" for w in prose.split())), (11, None, f"{prose}\n" + "more\nless\n" * 3), (12, None, "a b c d e f g h i j k l"), (13, None, " ".join(w * 9 for w in prose.split()))]
    judged, name = quality_rules.judge(spark.createDataFrame(rows + junk, SCHEMA))
    found = judged.select("doc_id", f"{name}.kept", f"{name}.base_failed").collect()
    assert {r.doc_id for r in found if r.kept} == {1, 2, 3, 4}
    assert {r.doc_id for r in found if r.base_failed} <= {11}


def test_failures_by_any_rule_count_for_the_host(spark):
    prose = "every word of this text stands in it only one time here"
    rows = [(i, f"good{i % 20}", prose) for i in range(400)] + [(1000 + i, "bad", prose + " #" * 9 if i % 10 else prose) for i in range(200)]
    kept = {r.doc_id for r in quality_rules.keep_good_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {*range(400)}


def test_clashing_names_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "b", "c", 3)], "doc_id long, quality string, text string, source string, host_rate int")
    judged, name = quality_rules.judge(docs)
    assert judged.columns == [*docs.columns, name] and name != "quality"
    assert judged.first()[name].kept is False
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0


def test_batches_of_texts_without_a_byte():
    """Only null and empty texts, and empty ones after a text that fills a slice of its own."""
    for texts in ([None, "", None], ["word " * 200_000, "", None], []):
        found = quality_rules.measure(pa.array(texts, pa.string()))
        assert [list(column[-2:]) for column in found] == [[0, 0][: len(texts)]] * len(found)
