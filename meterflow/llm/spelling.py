"""Spelling variants: words that differ by one letter, and the common form each of them goes back to.

Near words are found by an index of variable-length grams. A word with end
marks is cut, from every letter on, into the shortest gram that few words hold;
a gram stays longer only while its beginning is frequent. One changed letter
touches only the grams that cover it. So near words share all others, and even
one of their few rarest: those are joined, the grams not shared counted against
each word's own bound, and the remaining pairs compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.linking import written

LETTERS = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: Grams are this long. A word of 5 letters and its end marks always keeps one gram of up to 5 that a changed letter leaves whole.
SHORTEST, LONGEST = 2, 5
#: A gram that more words hold than this is frequent, and is made longer.
FREQUENT = 40
#: Words that a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000


def joined(a: DataFrame, b: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """A join that never gathers a side on the driver: all these tables grow with the vocabulary, and pack far smaller on disk than in memory."""
    return a.join(b.hint("merge"), on, how)


def lower_ascii(text: str) -> str:
    """A-Z in lower case; other letters stay as they are."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): every run of letters of the texts, A-Z in lower case, and how often it occurs. Null texts have none."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(LETTERS.findall(lower_ascii(value.as_py() or "")))
                if len(found) > COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found = Counter()
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gram_index(words: DataFrame) -> DataFrame:
    """Every word with a 64-bit map of its grams, those to look it up by, and how many of them one changed letter touches at most.

    Columns: word, length (with end marks), grams (the map), lookup (gram and place), touched.
    """
    marked = words.select("word", F.concat(F.lit("^"), "word", F.lit("$")).alias("marked")).withColumn("length", F.length("marked"))
    places = marked.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - SHORTEST + 1)).alias("at"))
    sizes = F.sequence(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.col("length") - F.col("at") + 1))
    text = F.substring("marked", F.col("at"), F.col("size"))
    cut = places.select("word", "length", "at", F.explode(sizes).alias("size"), "marked").select(
        "word", "length", "at", "size", F.xxhash64(text).alias("gram"),
        F.when(F.col("size") > SHORTEST, F.xxhash64(F.substring("marked", F.col("at"), F.col("size") - 1))).alias("beginning"),
        ((F.col("size") == LONGEST) | (F.col("at") + F.col("size") > F.col("length"))).alias("is_full"),
    )
    # The dictionary: grams whose beginning is frequent and that are not themselves, or can't be made longer.
    holders = cut.groupBy("gram").agg(F.count("*").alias("holders"), F.min("beginning").alias("beginning"), F.max("is_full").alias("is_full"))
    holders = written(holders, "gram_holders")
    frequent = holders.where(F.col("holders") > FREQUENT).select(F.col("gram").alias("beginning"), F.lit(True).alias("is_longer"))
    dictionary = joined(holders.where((F.col("holders") <= FREQUENT) | F.col("is_full")), frequent, "beginning", "left")
    dictionary = dictionary.where(F.col("beginning").isNull() | F.col("is_longer")).select("gram", "holders")
    chosen = joined(cut.select("word", "length", "at", "size", "gram"), dictionary, "gram")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("gram", F.lit(64)).cast("int"))
    lists = chosen.groupBy("word", "length").agg(
        F.bit_or(bit).alias("grams"), F.sort_array(F.collect_list(F.struct("holders", "gram", "at", "size"))).alias("list")
    )

    def covering(p: Column) -> Column:
        return F.size(F.filter("list", lambda g: (g["at"] <= p) & (g["at"] + g["size"] > p)))

    touched = F.array_max(F.transform(F.sequence(F.lit(2), F.col("length") - 1), covering))
    lookup = F.transform(F.slice("list", 1, F.col("touched") + 1), lambda g: F.struct(g["gram"].alias("gram"), g["at"].alias("at")))
    return lists.withColumn("touched", touched).select("word", "length", "grams", lookup.alias("lookup"), "touched")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all pairs, in both directions, that differ by one inserted, deleted or replaced letter."""
    index = written(gram_index(words), "grams")
    entries = index.select("word", "length", "grams", "touched", F.explode("lookup").alias("entry"))
    # A gram before the changed letter keeps its distance from the start of the word, one behind it that from the end.
    sides = F.array(F.col("entry.at"), F.col("entry.at") - F.col("length") - 1)
    entries = entries.select("word", "length", "grams", "touched", F.col("entry.gram").alias("gram"), F.explode(sides).alias("place"))
    a, b = entries.alias("a"), entries.alias("b")
    pairs = joined(a, b, ["gram", "place"]).where(
        (F.abs(F.col("a.length") - F.col("b.length")) <= 1)
        # Words of one length meet at both places; one will do.
        & ((F.col("place") > 0) | (F.col("a.length") != F.col("b.length")))
        # No word lacks more of the other's grams than a changed letter touches.
        & (F.bit_count(F.expr("a.grams & ~b.grams")) <= F.col("a.touched"))
        & (F.bit_count(F.expr("b.grams & ~a.grams")) <= F.col("b.touched"))
        & (F.col("a.word") < F.col("b.word"))
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    pairs = written(pairs.select(F.col("a.word").alias("word"), F.col("b.word").alias("near")).distinct(), "near_words")
    return pairs.union(pairs.select("near", "word"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every (word, form): the last form on the way. Each round doubles the steps taken."""
    ends = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(joined(ends, further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        ends = step.select("word", "root")
        if step.where("moved").isEmpty():
            return ends


def variants(counts: DataFrame) -> DataFrame:
    """Each frequent enough word of `word_counts` with its form, root and near words.

    Columns: word, form, root, n, n_near, form_n. A word's form is its near word
    of largest n (of equals, the first in code-point order), if that is at least
    twice its own n; else null. root follows forms to the last, and is the word
    itself if it has none. An empty table gives an empty one.
    """
    words = written(counts.where((F.col("n") >= LEAST_COUNT) & (F.length("word") >= LEAST_LETTERS)).select("word", "n"), "words")
    near = joined(near_words(words), words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    is_form = -F.col("best.col1") >= 2 * F.col("n")
    found = joined(words, best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.col1")).alias("form_n")
    )
    found = written(found, "forms")
    ends = roots(found.where("form IS NOT NULL"))
    return joined(found, ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
