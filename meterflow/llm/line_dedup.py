"""Remove lines that nearly repeat an earlier line of the corpus, by an exact set-similarity join.

A line is the set of its words. Words are ordered by rarity, so two lines that
are similar enough share one of their first few words. Of the pairs that do,
lengths, the places of the shared word and 64-bit maps of the two sets rule out
nearly all that are not similar; the words themselves are compared for the rest.
Lines of equal words are one class. A class is first compared with the
earliest line for each of its rare words, which settles most members of a
large group; only the rest is joined with everything that shares a word.
All steps are DataFrame operations on the JVM.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.linking import written
from meterflow.llm.text import unused_name

#: Least Jaccard similarity of two lines' word sets, in percent.
PERCENT = 90
#: Hashed counters of word frequency; their logarithms go to the tasks as one string.
COUNTERS = 1 << 18
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Rows of 64 marks each that may go to every task to tell which lines are to be compared.
MARK_ROWS = 1 << 20


def all_words(line: Column) -> Column:
    """The words of a line, A-Z lower-cased; with empty ones where blanks lead, end or follow each other."""
    ascii_only = F.octet_length(line) == F.length(line)
    folded = F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    # Most lines have blanks only, and one character is found faster than a pattern.
    return F.split(folded, F.when(line.rlike(r"[\x09-\x0D]"), WHITE_SPACE).otherwise(" "))


def words(line: Column) -> Column:
    """The distinct words of a line."""
    return F.array_remove(F.array_distinct(all_words(line)), "")


def word_rarity(docs: DataFrame, text: str) -> Column:
    """COUNTERS characters, each the logarithm of how often the words with that hash occur in lower case."""
    counter = F.pmod(F.xxhash64("word"), F.lit(COUNTERS)).cast("int")
    counts = docs.select(F.explode(F.split(F.lower(text), WHITE_SPACE)).alias("word")).groupBy(counter.alias("counter")).count().collect()
    table = bytearray(COUNTERS)
    for at, count in counts:
        table[at] = min(127, int(3 * log2(count)))
    return F.lit(table)


def word_codes(line: Column, rarity: Column) -> Column:
    """A line's distinct words as numbers that sort from rare to frequent."""

    def code(h: Column) -> Column:
        frequency = F.ascii(F.substring(rarity, F.pmod(h, F.lit(COUNTERS)).cast("int") + 1, F.lit(1)).cast("string"))
        return F.shiftleft(frequency.cast("long"), 56).bitwiseOR(F.shiftrightunsigned(h, 8))

    hashes = F.array_distinct(F.transform(all_words(line), lambda word: F.xxhash64(word)))
    return F.sort_array(F.transform(F.array_remove(hashes, F.xxhash64(F.lit(""))), code))


def numbered_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(at, content) for each line with a word; at holds the document's key and the line's number."""
    lines = docs.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line", "content"))
    return lines.where(F.col("content").rlike(r"[^\x20\x09-\x0D]")).select(F.struct("doc", "line").alias("at"), "content")


def enough(shared: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of n and m words with so many in common reach the similarity."""
    return (100 + percent) * shared >= percent * (n + m)


def could_match(percent: int) -> Column:
    """Whether lines a and b, which share the word at these places of their sets, may be similar, b being the later one.

    The words from the shared one on bound the overlap, and so do the sets'
    maps: each bit in which they differ stands for a word that only one has.
    """
    n, m = F.col("a.n"), F.col("b.n")
    places = F.least(n - F.col("a.place"), m - F.col("b.place"))
    differing = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    return enough(places, n, m, percent) & enough((n + m - differing) / 2, n, m, percent) & (F.col("a.at") < F.col("b.at"))


def classes(docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """(at, n, bits, prefix) for each distinct set of words: its earliest line, its size, the parity of words by hash, and its rarest words."""
    rarity = word_rarity(docs, text)
    coded = numbered_lines(docs, key, text).select("at", word_codes(F.col("content"), rarity).alias("codes"))
    n = F.size("codes")
    bits = F.aggregate("codes", F.lit(0).cast("long"), lambda found, code: found.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(F.lit(63)).cast("int"))))
    # The low half of a code suffices to join by: words that agree in it only add pairs to compare.
    prefix = F.transform(F.slice("codes", 1, n - F.ceil(percent * n / 100).cast("int") + 1), lambda code: F.shiftright(F.shiftleft(code, 32), 32).cast("int"))
    described = coded.select(F.xxhash64("codes").alias("id"), F.xxhash64(F.lit(1), "codes").alias("check"), F.struct("at", n.alias("n"), bits.alias("bits"), prefix.alias("prefix")).alias("one"))
    return described.groupBy("id", "check").agg(F.min("one").alias("one")).select("one.*")


def marked_lines(lines: DataFrame, wanted: DataFrame, count: int, most: int = MARK_ROWS) -> DataFrame:
    """The lines (at, content) at the `count` wanted places, and a few others.

    Every task gets marks at the hashes of the wanted places and drops lines
    without a mark, so that texts need not be shuffled to find some of their
    lines. Where a list is too long for `most` rows of marks, more others stay.
    """
    rows = min(most, 1 + count // 4)
    place = F.pmod(F.xxhash64("at"), F.lit(64 * rows))
    row, mark = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    marks = wanted.groupBy(row.alias("row")).agg(F.bit_or(mark).alias("marks"))
    return lines.join(F.broadcast(marks), row == F.col("row")).where(F.col("marks").bitwiseAND(mark) != 0).select("at", "content")


def similar(pairs: DataFrame, docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """The place `at` of each later line of the pairs (earlier, later) whose words are similar enough."""
    pairs = written(pairs.distinct(), "line-pairs")
    wanted = pairs.select(F.explode(F.array("earlier", "later")).alias("at")).distinct()
    marked = marked_lines(numbered_lines(docs, key, text), wanted, 2 * pairs.count())
    # No semi-join: Spark would carry it out before the marks are looked up, on all lines.
    lines = written(marked.join(wanted, "at"), "compared-lines")
    both = pairs.join(lines.toDF("earlier", "a"), "earlier").join(lines.toDF("later", "b"), "later")
    both = both.select("later", words(F.col("a")).alias("a"), words(F.col("b")).alias("b"))
    return both.where(enough(F.size(F.array_intersect("a", "b")), F.size("a"), F.size("b"), percent)).select(F.col("later").alias("at")).distinct()


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """(doc, line) of every line that is similar to an earlier one, by key and then by line number from 0.

    Every earlier line counts, also one that is itself removed. Lines without
    a word, as in null and empty texts, never match. Rows that repeat a key are
    taken for one document: a line number stands for that line in all of them.
    A null key comes first.
    """
    firsts = written(classes(docs, key, text, percent), "line-classes")
    # A set of n words has no similar set but itself unless one more word leaves it similar.
    several = firsts.where(100 * F.col("n") >= percent * (F.col("n") + 1))
    by_word = ["at", "n", "bits", F.posexplode("prefix").alias("place", "word")]
    entries = several.select(by_word)
    columns = [F.col("a.at").alias("earlier"), F.col("b.at").alias("later")]
    least = entries.groupBy("word").agg(F.min(F.struct("at", "n", "bits", "place")).alias("a"), F.count("*").alias("lines")).where("lines > 1")
    stars = entries.alias("b").join(least, "word").where(could_match(percent)).select(columns)
    settled = written(similar(stars, docs, key, text, percent), "settled-lines")
    rest = several.join(settled, "at", "left_anti").select(by_word)
    pairs = entries.alias("a").join(rest.alias("b"), F.col("a.word") == F.col("b.word")).where(could_match(percent)).select(columns)
    near = settled.union(similar(pairs, docs, key, text, percent))
    kept = firsts.select("at").join(near, "at", "left_anti")
    return numbered_lines(docs, key, text).select("at").join(kept, "at", "left_anti").select("at.doc", "at.line").distinct()


def removed_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """(doc, removed): the numbers of the repeated lines of each document that has any."""
    return repeated_lines(docs, key, text, percent).groupBy("doc").agg(F.sort_array(F.collect_list("line")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", length: str = "n_chars", percent: int = PERCENT) -> DataFrame:
    """docs without the repeated lines of their texts; the columns stay the same.

    A document of which no word is left goes entirely; documents without a
    repeated line stay as they are, null and empty ones too. The column
    `length`, where there is one, is brought up to date.
    """
    doc, removed = unused_name(docs, "line_doc"), unused_name(docs, "removed_lines")
    found = removed_lines(docs, key, text, percent).toDF(doc, removed)
    joined = docs.join(found, F.col(key).eqNullSafe(F.col(doc)), "left")
    lines = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed, i))
    changed = F.col(removed).isNotNull()
    out = joined.withColumn(text, F.when(changed, F.array_join(lines, "\n")).otherwise(F.col(text)))
    out = out.where(~changed | F.col(text).rlike(r"[^\x20\x09-\x0D]"))
    if length in docs.columns:
        out = out.withColumn(length, F.when(changed, F.length(text)).otherwise(F.col(length)).cast(docs.schema[length].dataType))
    return out.drop(doc, removed)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the documents table, how many lines it has and which of them repeat an earlier line."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counts = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    found = counts.join(removed_lines(docs), F.col("doc_id") == F.col("doc"), "left")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return found.select("doc_id", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines"))
