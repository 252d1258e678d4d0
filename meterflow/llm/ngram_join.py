"""Exact Jaccard self-join of documents on their sets of word n-grams.

Two documents are linked when their n-gram sets overlap enough. Candidates
come from prefix filtering: with n-grams in one common order, rarest first,
linked documents share one of their first few. Documents too few of whose
n-grams stand anywhere else are settled at once. Documents that share such an
n-gram, directly or through others, form a cluster; within a cluster the rows
of the document-by-n-gram incidence matrix are multiplied block by block,
which counts the overlaps, and pairs below the bound that follows from their
sizes are discarded. Each block returns links that connect its components, not
all its pairs, so the output stays linear in the number of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.blocks import codes, counts_of, in_blocks, known_codes, shared_codes
from meterflow.llm.linking import components, written
from meterflow.llm.text import LOWER, WHITE_SPACE, Slice, slices, span_hashes, unused_name, window_hashes

#: N-grams (with repeats over documents) that one block of a cluster may hold.
BLOCK_NGRAMS = 2_000_000
#: Prefix entries that one key bucket should hold.
BUCKET_ENTRIES = 2_000_000


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, A-Z lower-cased; a shorter text is one n-gram of all its words."""
    for part in slices(texts):
        folded = LOWER[part.raw]
        starts, ends, row = Slice(part.first, part.bounds, folded).words(WHITE_SPACE)
        words = span_hashes(folded, starts, ends)
        edges = np.searchsorted(row, np.arange(part.rows + 1))
        windows = window_hashes(words, size)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a >= size:
                yield np.unique(windows[a : b - size + 1])
            else:
                yield window_hashes(words[a:b], int(b - a)) if b > a else words[:0]


def shared_ngrams(blocked: DataFrame, size: int, buckets: int) -> DataFrame:
    """Packed rows that tell each block which of its n-grams stand in several documents."""

    def find(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for document, ngrams in zip(batch.column("row").to_numpy(), ngram_sets(batch.column("text"), size), strict=True):
            yield codes(ngrams, buckets), np.full(len(ngrams), document)

    return shared_codes(blocked, find)


def describe(blocked: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """(id, n_ngrams, digest, prefix, shared) for each document.

    A document can only be similar to another if enough of its n-grams stand in
    other documents too. Where they do, shared holds these, and prefix the
    rarest, of which any set similar enough has at least one; else both are null.
    """

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        keys, counts = known_codes(known)
        n, digests, prefixes, shared = [], [], [], []
        for chunk in texts.column("text").chunks:
            for ngrams in ngram_sets(chunk, size):
                found = counts_of(codes(ngrams, buckets), keys, counts)
                several, needed = ngrams[found > 1], -(-percent * len(ngrams) // 100)
                n.append(len(ngrams))
                if len(ngrams) and len(several) >= needed:
                    order = np.lexsort((several, found[found > 1]))
                    digests.append(hashlib.blake2b(ngrams.tobytes(), digest_size=16).digest())
                    prefixes.append(several[order[: len(several) - needed + 1]].tobytes())
                    shared.append(several.tobytes())
                else:
                    digests.append(None)
                    prefixes.append(None)
                    shared.append(None)
        columns = [pa.array(n, pa.int64()), *(pa.array(x, pa.binary()) for x in (digests, prefixes, shared))]
        return pa.table([texts.column("id"), *columns], names=["id", "n_ngrams", "digest", "prefix", "shared"])

    found = shared_ngrams(blocked, size, buckets)
    return blocked.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(run, "id long, n_ngrams long, digest binary, prefix binary, shared binary")


def stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For equal keys, links from each id to the smallest; and the keys themselves, each with its smallest id."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    least = ids[first][np.cumsum(first) - 1] if len(ids) else ids
    link = np.unique(np.stack([ids[ids != least], least[ids != least]]), axis=1)
    return link[0], link[1], keys[first], ids[first]


def candidate_links(sets: DataFrame, buckets: int) -> DataFrame:
    """Links (a, b) that join all documents with a prefix n-gram in common.

    Each batch links its own documents and passes on one document for each
    n-gram, so a very common one brings as many entries as there are batches.
    """

    def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.binary_length(batch.column(1)).to_numpy() // 8
            keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64)
            a, b, keys, ids = stars(keys, np.repeat(batch.column(0).to_numpy(), lengths))
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([-1], pa.int32()), "x": [a.tobytes()], "y": [b.tobytes()]})
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(1, buckets))
            for i, part in enumerate(np.split(order, cuts)):
                if len(part):
                    yield pa.RecordBatch.from_pydict({"bucket": pa.array([i], pa.int32()), "x": [keys[part].tobytes()], "y": [ids[part].tobytes()]})

    def across(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(x.as_py(), y.as_py()) for batch in batches for x, y in zip(batch.column(1), batch.column(2), strict=True)]
        a, b, _, _ = stars(np.frombuffer(b"".join([x for x, _ in found]), np.uint64), np.frombuffer(b"".join([y for _, y in found]), np.int64))
        yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column(0), batch.column(1), strict=True):
                yield pa.RecordBatch.from_pydict({"a": np.frombuffer(x.as_py(), np.int64), "b": np.frombuffer(y.as_py(), np.int64)})

    entries = written(sets.select("id", "prefix").mapInArrow(shared, "bucket int, x binary, y binary"), "prefixes")
    own = entries.where("bucket < 0").select("x", "y").mapInArrow(unpack, "a long, b long")
    return own.union(entries.where("bucket >= 0").groupBy("bucket").applyInArrow(across, "a long, b long"))


def block_links(ids: np.ndarray, side: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is similar among some documents, given their sizes and the n-grams they share with others.

    Row by row, the product of the incidence matrix with its transpose is
    accumulated over the n-grams that the row shares with documents of at most
    its own size. With two sides, only pairs across them count.
    """
    order = np.lexsort((ids, sizes))
    ids, side, sizes, sets = ids[order], side[order], sizes[order], [sets[i] for i in order]
    held = np.array([len(s) for s in sets])
    ngrams, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), held)
    by_column = np.argsort(ngrams, kind="stable")
    column_start = np.flatnonzero(np.append(True, np.diff(ngrams[by_column]) != 0))
    place = np.empty(len(ngrams), np.int64)
    place[by_column] = np.arange(len(ngrams))
    start = np.empty(len(ngrams), np.int64)
    start[by_column] = np.repeat(column_start, np.diff(np.append(column_start, len(ngrams))))
    documents, earlier, edges = row[by_column], place - start, np.append(0, np.cumsum(held))
    component, two = np.arange(len(sets)), side.any() and not side.all()
    for r in range(1, len(sets)):
        own = slice(edges[r], edges[r + 1])
        shares = earlier[own] > 0
        lengths, begin = earlier[own][shares], start[own][shares]
        if not len(lengths):
            continue
        at = np.repeat(begin - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
        overlap = np.bincount(documents[at], minlength=r)
        near = np.flatnonzero((100 + percent) * overlap >= percent * (sizes[r] + sizes[:r]))
        if two:
            near = near[side[near] != side[r]]
        joins = np.unique(component[near])
        if len(joins) and (len(joins) > 1 or joins[0] != component[r]):
            joins = np.append(joins, component[r])
            component[np.isin(component, joins)] = joins.min()
    linked = np.flatnonzero(component != np.arange(len(sets)))
    return ids[linked], ids[component[linked]]


def similar_links(classes: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar documents of one cluster; classes: id, n_ngrams, shared; clusters: node, component.

    A cluster too large for one block is dealt into parts, and each pair of
    parts is a block.
    """
    members = classes.join(clusters, F.col("id") == F.col("node")).select("id", "n_ngrams", "shared", F.col("component").alias("cluster"))
    total = members.groupBy("cluster").agg(F.sum("n_ngrams").alias("total"))
    parts = F.ceil(F.col("total") / BLOCK_NGRAMS).cast("int")
    dealt = members.join(total, "cluster").withColumn("own", F.pmod(F.xxhash64("id"), parts).cast("int"))
    blocks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    blocks = blocks.select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "n_ngrams", "shared")

    def multiply(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, own, sizes, sets = [], [], [], []
        for batch in batches:
            for column, name in ((ids, "id"), (own, "own"), (sizes, "n_ngrams")):
                column.append(batch.column(name).to_numpy())
            sets += [np.frombuffer(x.as_py(), np.uint64) for x in batch.column("shared")]
        a, b = block_links(np.concatenate(ids), np.concatenate(own) != key[1].as_py(), np.concatenate(sizes), sets, percent)
        yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return blocks.groupBy("cluster", "i", "j").applyInArrow(multiply, "a long, b long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_ngrams, component) for every row of docs.

    Documents link when 100 * shared n-grams >= percent * n-grams of both;
    component is the smallest key reachable by links. The key is a number. A
    null or blank text has no n-grams and no links; a text of fewer than `size`
    words is one n-gram. Rows that repeat a key count as linked. Rows with a
    null key are compared with nothing and have a null component.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    # Rows of one text or key may repeat; each counts as a document when n-grams are counted.
    blocked, blocks = in_blocks(docs.withColumn("row", F.monotonically_increasing_id()), "id", "text")
    sets = written(describe(blocked, size, percent, blocks), "ngram-sets")
    filled = sets.where("digest is not null and id is not null")
    # Equal sets are one class, with its smallest id; only that one is compared.
    least = filled.groupBy("digest").agg(F.min("id").alias("id"))
    classes = written(filled.join(least, ["digest", "id"], "left_semi").dropDuplicates(["digest"]), "classes")
    entries = classes.agg(F.sum(F.octet_length("prefix") / 8)).first()[0] or 0
    clusters = components(candidate_links(classes, 1 + int(entries) // BUCKET_ENTRIES))
    links = similar_links(classes, clusters, percent)
    copies = filled.join(classes.select("digest", F.col("id").alias("b")), "digest").where("id > b").select(F.col("id").alias("a"), "b")
    found = components(links.union(copies))
    return sets.join(found, sets["id"] == found["node"], "left").select(
        sets["id"].alias(key), "n_ngrams", F.coalesce("component", sets["id"]).alias("component")
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with only the smallest key of every component of similar documents; rows with a null key stay."""
    later = unused_name(docs, "later")
    found = similar_documents(docs, key, text).where(F.col(key) > F.col("component")).select(F.col(key).alias(later)).distinct()
    return docs.join(found, F.col(key) == F.col(later), "left_anti")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the documents table that share 85 % of their four-word shingles, by component."""
    found = similar_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), size=4, percent=85)
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("component").alias("component_id"))
