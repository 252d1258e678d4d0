import pytest

from meterflow.llm import line_dedup
from tests.llm.rows import SCHEMA, documents, edited, sentence


def brute_force(rows, percent):
    """(doc, line) of lines similar to an earlier one, by comparing all pairs."""
    lines = []
    for key, _, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        for i, line in enumerate((text or "").split("\n")):
            if own := set("".join(c.lower() if c.isascii() else c for c in line).split()):
                lines.append((key, i, own))
    return {
        (key, i) for at, (key, i, own) in enumerate(lines)
        if any(100 * len(own & other) >= percent * len(own | other) for k, j, other in lines[:at] if (k, j) != (key, i))
    }


def lines_of(n):
    return [(2000 + i, "x", "\n".join([edited(sentence(i % 7, 20), i, i % 4), "Same  line here", "", f"own {i} words, only this", "é À"])) for i in range(n)]


@pytest.mark.parametrize("percent", [80, 90])
def test_removed_lines_match_all_pairs(spark, percent):
    rows = [r for r in documents() if len(r[2] or "") < 10_000] + lines_of(60) + [(None, "x", "Same line here"), (5000, "x", "words  words\tin IN here\r\n here words in ")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, SCHEMA), percent=percent)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, percent)


def test_texts_lose_repeated_lines_and_clean_ones_stay(spark):
    rows = [(1, "title\nfirst text", 16, "a"), (2, "Title\nsecond one\n", 17, "b"), (3, "TITLE", 5, "c"), (4, None, None, "d"), (5, "", 0, "e"), (6, " \n", 2, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, removed_lines string")
    kept = line_dedup.remove_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.n_chars) for r in kept.collect()) == [(1, "title\nfirst text", 16), (2, "second one\n", 11), (4, None, None), (5, "", 0), (6, " \n", 2)]


def test_few_lines_but_the_wanted_ones_are_shuffled(spark):
    lines = spark.range(20_000).selectExpr("named_struct('doc', nullif(id div 4, 0), 'line', int(id % 4)) AS at", "string(id) AS content")
    wanted = lines.where("content % 50 = 0").select("at")
    found = {int(r.content) for r in line_dedup.marked_lines(lines, wanted, 400).collect()}
    assert found >= set(range(0, 20_000, 50)) and len(found) < 3000
    found = {int(r.content) for r in line_dedup.marked_lines(lines, wanted, 400, most=1).collect()}
    assert found >= set(range(0, 20_000, 50))


def test_empty_table(spark):
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
