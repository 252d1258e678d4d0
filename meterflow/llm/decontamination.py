"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of consecutive normalised words. Their
hashes go to every executor as one sorted table; each document's windows are
looked up in it, and a hit counts only after its words were compared with the
item's own. Documents are scanned in place, without a shuffle. The table takes
about five times the bytes of the items' texts, and a worker holds one block of
items at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.linking import written
from meterflow.llm.text import LOWER, NOT_ALPHANUMERIC, Slice, slices, span_hashes, unused_name, window_hashes, with_struct

WINDOW = 10
#: Bytes of benchmark text whose windows are sent to the executors at once.
BLOCK_BYTES = 32 << 20

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("words", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def normalised(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of a slice, and the start, end and row of its words."""
    folded = LOWER[part.raw]
    return folded, *Slice(part.first, part.bounds, folded).words(NOT_ALPHANUMERIC)


class Windows:
    """The windows of some benchmark items, as flat arrays.

    data holds the items' lower-cased texts one after another, starts and ends
    the bounds of their words in it, and first_word each item's first word.
    tables gives, by window length, the sorted hashes and the first word of each.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.names = [name for name, _ in items]
        data, starts, ends, counts = [], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        tables, n_bytes, n_words = defaultdict(list), 0, 0
        for part in slices(pa.array([text for _, text in items], pa.string())):
            folded, begin, end, row = normalised(part)
            words, of_item = span_hashes(folded, begin, end), np.bincount(row, minlength=part.rows)
            for size in np.unique(np.minimum(of_item[of_item > 0], window)).tolist():
                # A shorter item is one window as a whole.
                at = np.flatnonzero((row[: len(row) - size + 1] == row[size - 1 :]) & ((size == window) | (of_item[row[: len(row) - size + 1]] == size)))
                tables[size].append((window_hashes(words, size)[at], (at + n_words).astype(np.int32)))
            data.append(folded.tobytes())
            starts.append((begin + n_bytes).astype(np.int32))
            ends.append((end + n_bytes).astype(np.int32))
            counts.append(of_item)
            n_bytes, n_words = n_bytes + len(folded), n_words + len(words)
        self.data, self.starts, self.ends = b"".join(data), np.concatenate(starts), np.concatenate(ends)
        counts = np.concatenate(counts)
        self.first_word = np.cumsum(counts) - counts
        self.tables = {}
        for size, found in tables.items():
            hashes, at = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(hashes, kind="stable")
            self.tables[size] = hashes[order], at[order]

    def items_with(self, passage: bytes, size: int, h: np.uint64) -> set[str]:
        """The items that have this window of `size` words, whose hash is h."""
        hashes, at = self.tables[size]
        first, last = np.searchsorted(hashes, h), np.searchsorted(hashes, h, "right")
        same = [k for k in at[first:last] if joined(self.data, self.starts, self.ends, k, size) == passage]
        return {self.names[i] for i in np.searchsorted(self.first_word, same, "right") - 1}

    def find(self, texts: pa.Array) -> list[list]:
        """The HITS of every text: its word count, the places of hit words, and the items found."""
        n_words, places, items = np.zeros(len(texts), np.int64), [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
        for part in slices(texts):
            folded, starts, ends, row = normalised(part)
            n_words[part.first : part.first + part.rows] = np.bincount(row, minlength=part.rows)
            words, data = span_hashes(folded, starts, ends), None
            hit, found, known = np.zeros(len(words), bool), defaultdict(set), {}
            for size, (hashes, _) in self.tables.items():
                windows = window_hashes(words, size)
                near = hashes[np.minimum(np.searchsorted(hashes, windows), len(hashes) - 1)]
                for k in np.flatnonzero((near == windows) & (row[: len(windows)] == row[size - 1 :])):
                    data = data or folded.tobytes()
                    passage = joined(data, starts, ends, k, size)
                    if passage not in known:
                        known[passage] = self.items_with(passage, size, windows[k])
                    if known[passage]:
                        hit[k : k + size] = True
                        found[int(row[k])] |= known[passage]
            begin = np.searchsorted(row, np.arange(part.rows))
            for i, names in found.items():
                stop = begin[i] + n_words[part.first + i]
                places[part.first + i] = np.flatnonzero(hit[begin[i] : stop]).tolist()
                items[part.first + i] = sorted(names)
        return [n_words, places, items]


def joined(data: bytes, starts: np.ndarray, ends: np.ndarray, first: int, size: int) -> bytes:
    return b" ".join([data[a:b] for a, b in zip(starts[first : first + size].tolist(), ends[first : first + size].tolist(), strict=True)])


def item_blocks(benchmark: DataFrame, item: str, text: str, most: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's distinct items in blocks of at most `most` bytes (one longer item is a block of its own)."""
    block, size = [], 0
    rows = benchmark.select(F.col(item).cast("string"), text).where(F.col(item).isNotNull() & F.col(text).isNotNull()).distinct()
    for name, words in rows.toLocalIterator():
        if block and size + len(words.encode()) > most:
            yield block
            block, size = [], 0
        block.append((name, words))
        size += len(words.encode())
    if block:
        yield block


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_bytes: int = BLOCK_BYTES, cut: bool = False,
) -> tuple[DataFrame, str]:
    """Every row of docs with one more struct column (HITS), whose name is returned too.

    An item of fewer words than a window is one window; an item without words
    is never found. A null or empty text has no words and no hits. Items are
    named by their id as text; rows without an id or text are left out, and a
    repeated id counts once. A benchmark larger than `block_bytes` is searched
    for block by block, each with its own pass over the texts, whose result is
    written to the shared folder before the next begins. With `cut`, the texts
    lose the words found, with what stands between them.
    """
    name = unused_name(docs, "hits")
    found = table = None
    for block in item_blocks(benchmark, item, item_text, block_bytes):
        if table is not None:
            found = written(found, "benchmark-hits")
            table.unpersist()
        table = docs.sparkSession.sparkContext.broadcast(Windows(block, window))
        more = unused_name(found if found is not None else docs, "hits")
        found = with_struct(docs if found is None else found, text, more, HITS, lambda texts, t=table: t.value.find(texts))
        if more != name:
            both = F.struct(
                F.col(name)["n_words"].alias("n_words"),
                F.array_sort(F.array_union(F.col(name)["words"], F.col(more)["words"])).alias("words"),
                F.array_sort(F.array_union(F.col(name)["items"], F.col(more)["items"])).alias("items"),
            )
            found = found.withColumn(name, both).drop(more)
    if found is None:
        return with_struct(docs, text, name, HITS, Windows([], window).find), name
    if cut and more == name:
        # Found and cut by one function: a second one after it would have Spark keep twice as many Python workers.
        def find_and_cut(texts: pa.Array) -> list:
            hits = table.value.find(texts)
            return [without_words(texts, hits[1]), *hits]

        found = with_struct(docs, text, name, HITS, find_and_cut, new_text=True)
    elif cut:
        found = cut_texts(written(found, "benchmark-hits"), text, name)
    return found, name


def without_words(texts: pa.Array, places: list[list[int]]) -> list:
    """The texts without their words at these places, nor what stands between two neighbouring ones."""
    out = texts.to_pylist()
    for part in slices(texts):
        if not any(places[part.first : part.first + part.rows]):
            continue
        _, starts, ends, row = normalised(part)
        begin = np.searchsorted(row, np.arange(part.rows))
        for i in range(part.rows):
            if hit := places[part.first + i]:
                hit = np.array(hit)
                gaps = np.flatnonzero(np.diff(hit) > 1)
                first, last = hit[np.append(0, gaps + 1)] + begin[i], hit[np.append(gaps, len(hit) - 1)] + begin[i]
                data, kept, at = part.raw[part.bounds[i] : part.bounds[i + 1]].tobytes(), [], 0
                for a, b in zip(starts[first] - part.bounds[i], ends[last] - part.bounds[i], strict=True):
                    kept.append(data[at:a])
                    at = b
                out[part.first + i] = b"".join([*kept, data[at:]]).decode()
    return out


def cut_texts(found: DataFrame, text: str, name: str) -> DataFrame:
    """The rows of found, their texts without the words that the last column, `name`, lists."""
    at = found.columns.index(text)

    def cut(batches):
        for batch in batches:
            columns = list(batch.columns)
            columns[at] = pa.array(without_words(columns[at], columns[-1].field("words").to_pylist()), batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return found.mapInArrow(cut, found.schema)


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", length: str = "n_chars", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """docs with every benchmark passage cut from its texts; the columns stay the same.

    The passages' words go, with what stands between them. A document of which
    no word is left goes entirely; documents without a passage stay as they
    are. The column `length`, where there is one, is brought up to date.
    """
    found, name = find_passages(docs, benchmark, text, block_bytes=block_bytes, cut=True)
    hits = F.size(F.col(f"{name}.words"))
    out = found.where((hits == 0) | (hits < F.col(f"{name}.n_words")))
    if length in docs.columns:
        out = out.withColumn(length, F.when(hits > 0, F.length(text)).otherwise(F.col(length)).cast(docs.schema[length].dataType))
    return out.drop(name)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the documents table, the words and items of benchmark passages in it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found, name = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hits, items = F.size(F.col(f"{name}.words")).cast("long"), F.col(f"{name}.items")
    return found.select(
        "doc_id",
        F.col(f"{name}.n_words").alias("n_words"),
        hits.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )
