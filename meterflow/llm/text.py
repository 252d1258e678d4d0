"""Words and hashes of whole Arrow batches of texts, computed on the bytes with numpy.

A text is UTF-8; every separator used here is ASCII, so words can be cut and
hashed on the bytes without decoding. Batches are worked through in slices of
half a megabyte (a longer text is a slice of its own), which bounds memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 19
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII but digits and lower-case letters.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; only what a usual slice needs is kept for the next call."""
    if n <= SLICE_BYTES + 1 and base in _powers:
        return _powers[base][:n]
    table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
    table[0] = 1
    np.multiply.accumulate(table, out=table)
    if n <= SLICE_BYTES + 1:
        _powers[base] = table
    return table[:n]


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


_BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of raw[start:end] for every span, from one running polynomial sum."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * powers(MULTIPLIER, len(raw)), out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * powers(INVERSE, len(raw) + 1)[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive word hashes; shorter input gives none."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(MULTIPLIER) + words[i : i + n]
    return scramble(total)


def totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of flags within each [bounds[i], bounds[i + 1])."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


@dataclass
class Slice:
    """Consecutive texts of a batch: their bytes, and where each begins and ends in them."""

    first: int
    bounds: np.ndarray
    raw: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def words(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every maximal run of bytes that are no separators; none crosses texts."""
        inside = np.zeros(len(self.raw) + 2, bool)
        inside[1:-1] = ~separators[self.raw]
        new_text = np.zeros(len(self.raw) + 1, bool)
        new_text[self.bounds] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
        return starts, ends, np.searchsorted(self.bounds, starts, "right") - 1


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about `most` bytes; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + most, "right")) - 1)
        yield Slice(i, bounds[i : j + 1] - bounds[i], raw[bounds[i] : bounds[j]])
        i = j


def unused_name(df: DataFrame, stem: str) -> str:
    """`stem`, with underscores added until no column has that name."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def with_struct(
    df: DataFrame, text: str, name: str, fields: T.StructType, find: Callable[[pa.Array], list], new_text: bool = False
) -> DataFrame:
    """Add the struct column `name` that `find` computes from the text column, batch by batch.

    `find` returns one array or list for each field. With `new_text`, it
    returns the texts to put in place of the column's before those.
    """
    schema = T.StructType([*df.schema.fields, T.StructField(name, fields)])
    at = df.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [(f.name, to_arrow_type(f.dataType)) for f in fields]
        for batch in batches:
            found = find(batch.column(at))
            columns = list(batch.columns)
            if new_text:
                columns[at] = pa.array(found[0], batch.schema.field(at).type)
                found = found[1:]
            arrays = [v if isinstance(v, pa.Array) else pa.array(v, kind) for v, (_, kind) in zip(found, kinds, strict=True)]
            columns.append(pa.StructArray.from_arrays(arrays, names=[n for n, _ in kinds]))
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, name])

    return df.mapInArrow(run, schema)
