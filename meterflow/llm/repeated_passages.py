"""Remove passages that already stand in an earlier document, by prefix-free parsing.

Every text is parsed into overlapping phrases. A rolling hash triggers their
limits: of the 20-byte strings in each 50-byte window the one with the lowest
hash is the window's anchor, and consecutive windows with one anchor form a
phrase. Equal windows have equal anchors wherever they stand, so only phrases
with equal anchors need to be compared. The distinct phrases are the
dictionary; the parse says which documents hold each. The suffixes of an
anchor's phrases are sorted; a run of equal ones, with the smallest document
that the parse gives for its phrases, says in which documents that window
repeats an earlier one. In repetitive text the dictionary is much smaller than
the text, and only phrases whose anchor stands in several documents are sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.blocks import PACKED, by_bucket, codes, counts_of, in_blocks, known_codes, packed, shared_codes, unpacked
from meterflow.llm.text import Slice, slices, span_hashes

WINDOW = 50
ANCHOR = 20
ANCHORS = WINDOW - ANCHOR + 1
#: A phrase has at most as many windows as a window has possible anchors.
PHRASE_BYTES = ANCHORS + WINDOW - 1
LAST = np.iinfo(np.int64).max

PHRASE = np.dtype([("phrase", np.uint64), ("document", np.int64), ("windows", np.uint8), ("text", np.uint8, (PHRASE_BYTES,))])


class Phrases:
    """The phrases of a slice: anchor code (bucket in the upper half), hash, row, first window and number of windows."""

    def __init__(self, part: Slice, buckets: int):
        n = len(part.raw) - WINDOW + 1
        if n <= 0:
            self.anchor = self.hash = np.zeros(0, np.uint64)
            self.row = self.start = self.windows = np.zeros(0, np.int64)
            return
        at = np.arange(len(part.raw) - ANCHOR + 1)
        hashes = span_hashes(part.raw, at, at + ANCHOR)
        # Lowest hash of each window, leftmost if equal, with its place in the lower half.
        lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        for step in (1, 2, 4, 8, ANCHORS - 16):
            lowest = np.minimum(lowest[:-step], lowest[step:])
        row = np.repeat(np.arange(part.rows), np.diff(part.bounds))[:n]
        inside = np.flatnonzero(at[:n] + WINDOW <= part.bounds[row + 1])
        anchor = (lowest[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        self.start, self.windows = inside[first], np.diff(np.append(first, len(inside)))
        self.row = row[self.start]
        found = hashes[anchor[first]]
        self.anchor = codes(found, buckets)
        self.hash = span_hashes(part.raw, self.start, self.start + self.windows + WINDOW - 1)


def text_column(table: pa.Table) -> pa.Array:
    return pa.concat_arrays([pa.array([], pa.large_string()), *table.column("text").cast(pa.large_string()).chunks])


def document_column(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table.column("id").fill_null(LAST).to_numpy()


def bucket_of(anchor: np.ndarray) -> np.ndarray:
    return (anchor >> np.uint64(32)).astype(np.int64)


def smallest(keys: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of one row of each key that has its smallest document, that document, and the place of every row's key."""
    order = np.lexsort((documents, keys))
    first = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    where = np.empty(len(keys), np.int64)
    where[order] = np.cumsum(first) - 1
    return order[first], documents[order[first]], where


def shared_anchors(blocked: DataFrame, buckets: int) -> DataFrame:
    """Packed rows that tell each block which of its anchors stand in more than one document."""

    def find(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = document_column(batch)
        for part in slices(batch.column("text")):
            found = Phrases(part, buckets)
            yield found.anchor, ids[part.first + found.row]

    return shared_codes(blocked, find)


def dictionary(blocked: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """Packed rows of each block's distinct phrases at shared anchors, each with its smallest document there."""

    def cut(key: tuple, texts: pa.Table, known: pa.Table) -> pa.Table:
        shared, counts = known_codes(known)
        ids, anchors, rows = document_column(texts), [np.zeros(0, np.uint64)], [np.zeros(0, PHRASE)]
        for part in slices(text_column(texts)) if len(shared) > 1 else ():
            found = Phrases(part, buckets)
            at = np.flatnonzero(counts_of(found.anchor, shared, counts) > 1)
            chosen, least, _ = smallest(found.hash[at], ids[part.first + found.row[at]]) if len(at) else (at, at, at)
            at, row = at[chosen], np.zeros(len(chosen), PHRASE)
            row["phrase"], row["document"], row["windows"] = found.hash[at], least, found.windows[at]
            places = np.arange(PHRASE_BYTES)
            bytes_at = np.minimum(found.start[at][:, None] + places, len(part.raw) - 1)
            row["text"] = np.where(places < (found.windows[at] + WINDOW - 1)[:, None], part.raw[bytes_at], 0)
            anchors.append(found.anchor[at])
            rows.append(row)
        anchors, rows = np.concatenate(anchors), np.concatenate(rows)
        if len(rows):
            at, _, _ = smallest(rows["phrase"], rows["document"])
            anchors, rows = anchors[at], rows[at]
        return pa.Table.from_batches(by_bucket(bucket_of(anchors), key[0].as_py(), anchors, rows), packed(0, 0, anchors[:0], rows[:0]).schema)

    return blocked.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(cut, PACKED)


def repeats(phrases: DataFrame) -> DataFrame:
    """Packed rows that tell each block, as bits, which windows of its phrases stand in a smaller document."""

    def order(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [row for batch in batches for row in unpacked(batch, PHRASE)]
        anchors, rows = np.concatenate([k for _, k, _ in found]), np.concatenate([v for _, _, v in found])
        chosen, least, where = smallest(rows["phrase"], rows["document"])
        hits = earlier_windows(anchors[chosen], rows[chosen], least)
        # hits[p, w]: the smallest document with window w of phrase p.
        bits = np.zeros(len(rows), np.uint32)
        for w in range(ANCHORS):
            bits |= (hits[where, w] < rows["document"]).astype(np.uint32) << np.uint32(w)
        at = 0
        for block, k, v in found:
            own = bits[at : at + len(k)]
            at += len(k)
            if own.any():
                yield packed(key[0].as_py(), block, v["phrase"][own > 0], own[own > 0])

    return phrases.groupBy("bucket").applyInArrow(order, PACKED)


def earlier_windows(anchors: np.ndarray, phrases: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each window of distinct phrases, the smallest document of any phrase that has it (LAST beyond a phrase's end).

    The array of all suffixes of at least WINDOW bytes is sorted by their first
    WINDOW bytes. Anchors with a single phrase need no sorting.
    """
    hits = np.where(np.arange(ANCHORS) < phrases["windows"][:, None], least[:, None], LAST)
    _, where, count = np.unique(anchors, return_inverse=True, return_counts=True)
    several = np.flatnonzero(count[where] > 1)
    phrase = np.repeat(several, phrases["windows"][several])
    if len(phrase):
        lengths = phrases["windows"][several].astype(np.int64)
        window = np.arange(len(phrase)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        every = np.lib.stride_tricks.sliding_window_view(phrases["text"], WINDOW, axis=1)
        suffixes = np.ascontiguousarray(every[phrase, window]).view(f"S{WINDOW}").ravel()
        order = np.argsort(suffixes)
        new = np.append(True, suffixes[order[1:]] != suffixes[order[:-1]])
        smallest_of_run = np.minimum.reduceat(least[phrase[order]], np.flatnonzero(new))
        hits[phrase[order], window[order]] = smallest_of_run[np.cumsum(new) - 1]
    return hits


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, spans, kept) for every row of docs.

    spans are the maximal runs of bytes, as (start, end) in the UTF-8 text,
    covered by a string of WINDOW bytes that also starts in a document with a
    smaller key; kept are the other bytes, joined. Strings are judged on the
    texts as they came. The key is a whole number; rows that repeat one are not
    earlier than each other, and a null key comes last. A null text is empty;
    texts shorter than a window have no spans.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    blocked, blocks = in_blocks(docs, "id", "text")
    found = repeats(dictionary(blocked, shared_anchors(blocked, blocks), blocks))

    def remove(texts: pa.Table, known: pa.Table) -> pa.Table:
        rows = [*unpacked(known, np.uint32)]
        keys, bits = np.concatenate([np.zeros(1, np.uint64), *(k for _, k, _ in rows)]), np.concatenate([np.zeros(1, np.uint32), *(v for _, _, v in rows)])
        order = np.argsort(keys, kind="stable")
        keys, bits = keys[order], bits[order]
        column, ids = text_column(texts), document_column(texts)
        parsed = [(part, Phrases(part, 1)) for part in slices(column)]
        phrases = np.concatenate([np.zeros(0, np.uint64), *(p.hash for _, p in parsed)])
        documents = np.concatenate([np.zeros(0, np.int64), *(ids[part.first + p.row] for part, p in parsed)])
        hit = np.zeros(len(phrases), np.uint32)
        if len(phrases):
            near = np.searchsorted(keys, phrases).clip(max=len(keys) - 1)
            hit = np.where(keys[near] == phrases, bits[near], 0).astype(np.uint32)
            _, least, where = smallest(phrases, documents)
            hit[documents > least[where]] = 0xFFFFFFFF
        n_bytes, spans, kept, at = [], [], [], 0
        for part, p in parsed:
            covered = covered_bytes(len(part.raw), p, hit[at : at + len(p.hash)])
            at += len(p.hash)
            for a, b in zip(part.bounds[:-1], part.bounds[1:], strict=True):
                edges = np.flatnonzero(np.diff(covered[a:b].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                n_bytes.append(int(b - a))
                spans.append([{"start": int(x), "end": int(y)} for x, y in edges])
                kept.append(part.raw[a:b][~covered[a:b]].tobytes())
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([texts.column("id"), pa.array(n_bytes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())], names=["id", "n_bytes", "spans", "kept"])

    schema = "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return blocked.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(remove, schema).withColumnRenamed("id", key)


def covered_bytes(n: int, phrases: Phrases, hit: np.ndarray) -> np.ndarray:
    """Which of n bytes lie in a window whose bit is set."""
    edges = np.zeros(n + 1, np.int64)
    some = np.flatnonzero(hit)
    for w in range(ANCHORS):
        at = some[(w < phrases.windows[some]) & (hit[some] >> np.uint32(w) & 1 > 0)]
        np.add.at(edges, phrases.start[at] + w, 1)
        np.add.at(edges, phrases.start[at] + w + WINDOW, -1)
    return np.cumsum(edges[:-1]) > 0


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the documents table, what is removed because an earlier document has it, and a digest of the rest."""
    found = find_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
