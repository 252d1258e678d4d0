"""Documents dealt into blocks of a few megabytes, and tables of 64-bit keys exchanged between blocks and key buckets.

A block's distinct keys travel packed in binary columns, one row for each
bucket they fall into, so a key that a third of all documents hold brings one
entry from each block, not one from each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def in_blocks(docs: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """docs with the column block, which follows from a row's key, and how many blocks there are."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + size // block_bytes
    return docs.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")), blocks


def by_bucket(bucket: np.ndarray, block: int, keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(bucket, block, keys, values) rows that hold these keys and their values, a row for each bucket."""
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield packed(int(bucket[order[a]]), block, keys[order[a:b]], values[order[a:b]])


def packed(bucket: int, block: int, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([bucket], pa.int32()), pa.array([block], pa.int32()), pa.array([keys.tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary())],
        names=["bucket", "block", "keys", "values"],
    )


PACKED = "bucket int, block int, keys binary, values binary"


def unpacked(rows: pa.Table | pa.RecordBatch, value_type: type) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(block, keys, values) of each packed row."""
    for block, keys, values in zip(rows.column("block"), rows.column("keys"), rows.column("values"), strict=True):
        yield block.as_py(), np.frombuffer(keys.as_py(), np.uint64), np.frombuffer(values.as_py(), value_type)


def codes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """64-bit hashes as codes with their bucket in the upper half and 32 other bits in the lower."""
    return (hashes % np.uint64(buckets)) << np.uint64(32) | hashes >> np.uint64(32)


def shared_codes(blocked: DataFrame, find: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Packed rows that tell each block which of its codes stand in several documents, and in how many (255 for more).

    `find` gives the codes of a batch of blocked, each with its document. Two
    codes in some thousand million are taken for each other, so a few more than
    the shared ones are returned, and never fewer.
    """

    def own(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [pair for batch in batches for pair in find(batch)]
        if found and len(keys := np.concatenate([k for k, _ in found])):
            documents = np.concatenate([d for _, d in found])
            order = np.lexsort((documents, keys))
            keys, documents = keys[order], documents[order]
            new = np.append(True, keys[1:] != keys[:-1])
            other = new | np.append(True, documents[1:] != documents[:-1])
            keys, counts = keys[new], np.minimum(np.add.reduceat(other.astype(np.int64), np.flatnonzero(new)), 255)
            yield from by_bucket((keys >> np.uint64(32)).astype(np.int64), key[0].as_py(), keys.astype(np.uint32), counts.astype(np.uint8))

    def across(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(block.as_py(), np.frombuffer(k.as_py(), np.uint32), np.frombuffer(v.as_py(), np.uint8)) for b in batches for block, k, v in zip(b.column("block"), b.column("keys"), b.column("values"), strict=True)]
        keys, counts = np.concatenate([k for _, k, _ in rows]), np.concatenate([v for _, _, v in rows])
        order = np.argsort(keys, kind="stable")
        new = np.append(True, keys[order[1:]] != keys[order[:-1]])
        total = np.minimum(np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new)), 255).astype(np.uint8)
        counts = np.empty(len(keys), np.uint8)
        counts[order] = total[np.cumsum(new) - 1]
        at = 0
        for block, k, _ in rows:
            n = counts[at : at + len(k)]
            at += len(k)
            if (n > 1).any():
                yield packed(key[0].as_py(), block, k[n > 1], n[n > 1])

    return blocked.groupBy("block").applyInArrow(own, PACKED).groupBy("bucket").applyInArrow(across, PACKED)


def known_codes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The sorted codes that `shared_codes` returned to a block, and their counts; one zero code at least."""
    found = [(np.frombuffer(k.as_py(), np.uint32).astype(np.uint64) | np.uint64(b.as_py() << 32), np.frombuffer(v.as_py(), np.uint8)) for b, k, v in zip(rows.column("bucket"), rows.column("keys"), rows.column("values"), strict=True)]
    keys = np.concatenate([np.zeros(1, np.uint64), *(k for k, _ in found)])
    order = np.argsort(keys, kind="stable")
    return keys[order], np.concatenate([np.zeros(1, np.uint8), *(v for _, v in found)])[order]


def counts_of(wanted: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many documents hold each wanted code; 1 for codes that are not among the shared ones."""
    at = np.searchsorted(keys, wanted, "right") - 1
    return np.where(keys[at] == wanted, np.maximum(counts[at], 1), 1)
