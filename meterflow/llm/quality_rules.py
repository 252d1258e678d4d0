"""Quality rules for web documents, judged per document and per host.

A document fails the base rules when it has too few words or when too many of
its words lie in repeated five-word windows. It also fails when it has many
symbols for its words, when many of its lines repeat earlier ones, or when its
words are on average shorter or longer than those of prose. A text written
without spaces has very long words in this sense.

Failures are added up by host, each host's failure rate is shrunk towards the
rate usual among hosts with a beta prior fitted to them, and every document of
a host whose shrunk rate is above the limit is rejected. Shrinking keeps a host
with a handful of documents from being judged on one or two failures.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.text import WHITE_SPACE, scramble, slices, span_hashes, totals, unused_name, window_hashes, with_struct

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_SYMBOLS_PERCENT = 10
#: Above a third, so that one repeated line among three does not count.
MAX_REPEATED_LINES_PERCENT = 40
MEAN_WORD_LENGTHS = (3, 12)
MAX_HOST_FAILURE_RATE = 0.5
WINDOW = 5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = T.StructType([T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")])


def measure(texts) -> list[np.ndarray]:
    """The MEASURES of every text: words, characters in words, symbols, repeated lines, repeated words, lines."""
    out = np.zeros((len(MEASURES), len(texts)), np.int64)
    for part in slices(texts):
        raw, bounds, rows = part.raw, part.bounds, part.rows
        starts, ends, row = part.words(WHITE_SPACE)
        of_row = np.searchsorted(row, np.arange(rows + 1))
        own = out[:, part.first : part.first + rows]
        own[0] = np.diff(of_row)
        own[1] = totals(~WHITE_SPACE[raw] & ((raw & 0xC0) != 0x80), bounds)
        own[2] = totals(SYMBOLS[raw], bounds)
        own[3], own[5] = repeated_lines(raw, bounds, starts, rows)
        own[4] = repeated_words(span_hashes(raw, starts, ends), row, of_row)
    return list(out)


def repeated_lines(raw: np.ndarray, bounds: np.ndarray, words: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word that equal an earlier line of their text, and all lines with a word, per text."""
    if not len(raw):
        return np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    breaks = np.flatnonzero(raw == ord("\n"))
    starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    starts = starts[starts < len(raw)]
    ends = np.append(starts[1:], len(raw))
    ends = ends - (raw[ends - 1] == ord("\n"))
    filled = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    starts, ends = starts[filled], ends[filled]
    row = np.searchsorted(bounds, starts, "right") - 1
    lines = span_hashes(raw, starts, ends) + scramble(row.astype(np.uint64))
    first = np.unique(lines, return_index=True)[1]
    filled = np.bincount(row, minlength=rows)
    return filled - np.bincount(row[first], minlength=rows), filled


def repeated_words(words: np.ndarray, row: np.ndarray, of_row: np.ndarray) -> np.ndarray:
    """Words that lie in a window found twice or more in their text, per text."""
    windows = window_hashes(words, WINDOW)
    if not len(windows):
        return np.zeros(len(of_row) - 1, np.int64)
    at = np.flatnonzero(row[: len(windows)] == row[WINDOW - 1 :])
    keys = windows[at] + scramble(row[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[at[again]] += 1
    edges[at[again] + WINDOW] -= 1
    return totals(np.cumsum(edges[:-1]) > 0, of_row)


def base_failed(measures: Column) -> Column:
    """Whether a document fails the base rules on its own measures."""
    return (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"])


def failed(measures: Column) -> Column:
    """Whether a document fails any rule on its own measures."""
    shortest, longest = MEAN_WORD_LENGTHS
    return (
        base_failed(measures)
        | (100 * measures["n_symbols"] > MAX_SYMBOLS_PERCENT * measures["n_words"])
        | (100 * measures["n_dup_lines"] > MAX_REPEATED_LINES_PERCENT * measures["n_lines"])
        | ~measures["word_chars"].between(shortest * measures["n_words"], longest * measures["n_words"])
    )


def host_rates(judged: DataFrame, host: str, failure: str) -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk by the beta prior that fits the hosts.

    The prior's mean is the mean host rate; its weight follows from how much
    the rates differ beyond what chance explains. Hosts that do not differ
    give a prior of large weight, so all of them get the common rate.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(host).agg(F.count("*").alias("documents"), F.sum(F.col(failure).cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    seen = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))).first()
    mean, variance, chance = (x or 0.0 for x in seen)
    spread = mean * (1 - mean)
    excess = max(variance - spread * chance, 1e-6)
    weight = min(max(spread / excess - 1, 1.0), 1e4)
    return hosts.withColumn("rate", (F.col("failures") + mean * weight) / (F.col("documents") + weight))


def judge(docs: DataFrame, text: str = "text", host: str = "source", max_host_rate: float = MAX_HOST_FAILURE_RATE) -> tuple[DataFrame, str]:
    """Every row of docs with one more struct column, whose name is returned too.

    The struct holds the MEASURES, base_failed, host_rate and kept; kept and
    host_rate rest on all rules, base_failed on the base rules. A null text
    has no words and so fails. A row without a host is judged on its own
    measures alone and has no host_rate. Repeated rows stay repeated and count
    each time; an empty table gives an empty one. Columns of docs keep their
    names: the new column takes one that is free.
    """
    name = unused_name(docs, "quality")
    measured = with_struct(docs, text, name, MEASURES, measure)
    measured = measured.withColumn(name, F.struct(f"{name}.*", base_failed(F.col(name)).alias("base_failed")))
    own = with_struct(docs.select(F.col(host).alias("host"), F.col(text).alias("text")), "text", "measures", MEASURES, measure)
    hosts = host_rates(own.select("host", failed(F.col("measures")).alias("failed")), "host", "failed")
    key, rate = unused_name(docs, "host_key"), unused_name(docs, "host_rate")
    hosts = hosts.select(F.col("host").alias(key), F.col("rate").alias(rate))
    joined = measured.join(hosts, F.col(host) == F.col(key), "left")
    kept = ~failed(F.col(name)) & F.coalesce(F.col(rate) <= max_host_rate, F.lit(True))
    verdict = F.struct(f"{name}.*", F.col(rate).alias("host_rate"), kept.alias("kept"))
    return joined.withColumn(name, verdict).drop(key, rate), name


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs that pass the rules, with the columns of docs."""
    judged, name = judge(docs)
    return judged.where(F.col(f"{name}.kept")).drop(name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document of the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    judged, name = judge(docs)
    return judged.select("doc_id", f"{name}.*")
