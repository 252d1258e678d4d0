"""Score texts with a language model learnt from the corpus by logistic context mixing.

A token is a word or a document's end. Its hash begins with CODE_BITS bits, and
the model predicts these one after another, each from the bits before it and
from what precedes the word. Five predictors give their odds:

- how often the bit was one, whatever came before the word;
- the same after the last word, after its last three bytes, and after the
  shortest of the last 16 words (mostly an article or preposition, which tells
  the language and the kind of text), all from tables of hashed contexts;
- the word that most often follows the last two words in the corpus.

Weights chosen by how sure the last predictor is combine them. Every text
starts with START and refines the weights while it is read, after 64 tokens and
then each time its length has doubled. Among the known words with one code,
each has its share of their training tokens. The weight of a new word is the
share of training tokens that occur once, which estimates how often the next
word is new. Half of it goes to its spelling, bit by bit from the one to three
bytes before, and half alike to the words that the training texts lack, which
are taken to be as many as those that occur once. So a word that is spelt like
no other costs little more than a word seen once.

All counts cover every token of every training text. Word counts and word
sequences grow with the corpus and stay distributed: each block of documents
gets those of its own words. Only the tables of hashed contexts have a fixed
size and are broadcast. No result depends on partitions or on sampling.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.blocks import PACKED, by_bucket, in_blocks, packed
from meterflow.llm.linking import written
from meterflow.llm.text import LOWER, MULTIPLIER, WHITE_SPACE, Slice, scramble, slices, span_hashes

CODE_BITS = 12
LOW = np.uint64((1 << CODE_BITS) - 1)
#: Orders of the spelling, and hashed contexts of words.
ORDERS, RECENT = 3, 3
#: Last bytes of a word that make a context.
SUFFIX = 3
#: Sizes of a spelling order's table and, in contexts, of a word context's.
TABLE_BITS, CONTEXT_BITS = 20, 9
#: Symbols spelt, or tokens predicted, at once.
CHUNK = 20_000
END = np.uint64(0x9D8A3F1B5C7E2461)
TEXT_START = np.uint64(0xFFFFFFFFFFFFFFFF)
WORD_START = 1
#: Observations' worth of belief in the shorter context when a longer one's rate is taken.
BELIEF, SPELLING_BELIEF = 1.0, 16.0
#: First weights of the predictors: without a known sequence, with one seen once, and with one seen more often.
START = np.array([[-0.3, 0.4, 0.5, 0.4, 0.0], [0.0, 0.2, 0.2, 0.2, 0.8], [0.0, 0.1, 0.1, 0.1, 0.9]])
#: Tokens read before the first refinement, and how firmly a text holds to its weights.
FIRST_STEP, INERTIA = 64, 50.0


def spelt(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol of all words, each word closed by a blank, together with the ORDERS symbols before it; and the words' lengths.

    The symbol is the lowest byte, and the one just before it the highest.
    """
    symbols = np.frombuffer(b"".join([w + b" " for w in words]), np.uint8).astype(np.uint64)
    lengths = np.array([len(w) + 1 for w in words], np.int64)
    place, so_far = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths), np.zeros(len(symbols), np.uint64)
    for k in range(1, ORDERS + 1):
        before = np.full(len(symbols), WORD_START, np.uint64)
        before[k:] = np.where(place[k:] >= k, symbols[:-k], WORD_START)
        so_far = so_far << np.uint64(8) | before
    return so_far << np.uint64(8) | symbols, lengths


def spelling_slots(spelt_symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits of every symbol: its table slot for each order, and the bit."""
    around = np.stack([(spelt_symbols >> np.uint64(8 * (ORDERS - k)) << np.uint64(3) | np.uint64(k)) << np.uint64(8) for k in range(ORDERS)])
    symbols = spelt_symbols.astype(np.int64) & 255
    for b in range(7, -1, -1):
        node = (1 << (7 - b) | symbols >> (b + 1)).astype(np.uint64)
        yield (scramble(around | node) >> np.uint64(64 - TABLE_BITS)).astype(np.int64), symbols >> b & 1


def count_spelling(table: np.ndarray, words: list[bytes], times: np.ndarray) -> None:
    """Add the bits of these words, each occurring so many times, to table[order, 2 * slot + bit]."""
    if not words:
        return
    symbols, lengths = spelt(words)
    # Words share most of their runs of letters, and equal ones have the same slots. Both numbers fit in 32 bits.
    both = np.sort(symbols << np.uint64(32) | np.repeat(times.astype(np.uint64), lengths))
    first = np.flatnonzero(np.append(True, np.diff(both >> np.uint64(32)) > 0))
    symbols, times = both[first] >> np.uint64(32), np.add.reduceat(both & np.uint64(0xFFFFFFFF), first).astype(np.uint32)
    for i in range(0, len(symbols), CHUNK):
        for slots, bit in spelling_slots(symbols[i : i + CHUNK]):
            for k in range(ORDERS):
                np.add.at(table[k], 2 * slots[k] + bit, times[i : i + CHUNK])


def spelling_log10(table: np.ndarray, words: list[bytes]) -> np.ndarray:
    """log10 probability of spelling each word and its end; each order's rate leans on that of the order below."""
    symbols, lengths = spelt(words)
    found = np.zeros(len(symbols))
    for i in range(0, len(symbols), CHUNK):
        for slots, bit in spelling_slots(symbols[i : i + CHUNK]):
            one = np.full(len(bit), 0.5)
            for k in range(ORDERS):
                one = leaning(table[k].reshape(-1, 2)[slots[k]], one, SPELLING_BELIEF)
            found[i : i + CHUNK] += np.log10(np.maximum(np.where(bit == 1, one, 1 - one), 1e-16))
    return np.add.reduceat(found, np.cumsum(lengths) - lengths) if len(found) else found


def leaning(counts: np.ndarray, below: np.ndarray, belief: float = BELIEF) -> np.ndarray:
    """Rate of ones after these (zeros, ones) counts, drawn towards that of a shorter context."""
    return (counts[:, 1] + belief * below) / (counts[:, 0] + counts[:, 1] + belief)


@dataclass
class Tokens:
    """The tokens of a slice of texts, each text closed by END; place counts from 0 within a text."""

    words: np.ndarray
    row: np.ndarray
    place: np.ndarray
    #: For each token its word's bounds in data; both 0 for an end.
    starts: np.ndarray
    ends: np.ndarray
    data: bytes

    def before(self, values: np.ndarray, back: int) -> np.ndarray:
        """Each token's value of the token so many places before; TEXT_START where the text has none."""
        out = np.full(len(values), TEXT_START)
        out[back:] = np.where(self.place[back:] >= back, values[:-back], TEXT_START)
        return out

    def recent(self) -> np.ndarray:
        """The number of each token's RECENT hashed contexts: the last word, the shortest of the last 16, and the last word's end."""
        length = np.minimum(self.ends - self.starts, 254).astype(np.uint64)
        shortest = self.before(length << np.uint64(56) | self.words >> np.uint64(8), 1)
        for back in (1, 2, 4, 8):
            shortest = np.minimum(shortest, self.before(shortest, back))
        raw, suffix = np.frombuffer(self.data or b" ", np.uint8), np.zeros(len(self.words), np.uint64)
        for back in range(1, SUFFIX + 1):
            suffix = suffix << np.uint64(8) | np.where(self.ends - back >= self.starts, raw[self.ends - back], 0).astype(np.uint64)
        contexts = np.stack([self.before(self.words, 1), scramble(shortest), scramble(self.before(suffix, 1) + np.uint64(1))])
        return (contexts >> np.uint64(64 - CONTEXT_BITS)).astype(np.int64)

    def sequences(self) -> np.ndarray:
        """Hash of the last two words, with the low bits free for a code."""
        return scramble(self.before(self.words, 2) * np.uint64(MULTIPLIER) + self.before(self.words, 1)) & ~LOW


def code_of(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - CODE_BITS)).astype(np.int64)


def tokens(part: Slice) -> Tokens:
    """All words of a slice, A-Z lower-cased, and the ends of its texts."""
    folded = LOWER[part.raw]
    starts, ends, row = Slice(part.first, part.bounds, folded).words(WHITE_SPACE)
    lengths = np.bincount(row, minlength=part.rows) + 1
    at, n = np.arange(len(row)) + row, len(row) + part.rows
    words, begin, end = np.full(n, END), np.zeros(n, np.int64), np.zeros(n, np.int64)
    words[at], begin[at], end[at] = span_hashes(folded, starts, ends), starts, ends
    return Tokens(words, np.repeat(np.arange(part.rows), lengths), np.arange(n) - np.repeat(np.cumsum(lengths) - lengths, lengths), begin, end, folded.tobytes())


def spelling_of(own: Tokens, chosen: np.ndarray) -> list[bytes]:
    return [own.data[a:b] for a, b in zip(own.starts[chosen].tolist(), own.ends[chosen].tolist(), strict=True)]


def node_odds(codes: np.ndarray, plain: np.ndarray | float) -> np.ndarray:
    """Log odds of a one at every node of the codes' tree, from how often each code occurred in each context.

    Node 1 is the root, and node 2 * i + bit follows node i. plain is the rate
    of ones at each node that few occurrences are drawn towards.
    """
    out, level = np.zeros(codes.shape, np.float32), codes
    for depth in range(CODE_BITS - 1, -1, -1):
        here = slice(1 << depth, 2 << depth)
        zeros, ones = level[..., ::2], level[..., 1::2]
        rate = plain if isinstance(plain, float) else plain[here]
        out[..., here] = np.log((ones + np.float32(BELIEF) * rate) / (zeros + np.float32(BELIEF) * (1 - rate)))
        level = zeros + ones
    return out


@dataclass
class Model:
    """What the training texts say of codes and spellings.

    codes: occurrences of each code; plain and recent: log odds at every node of
    the codes' tree, overall and by hashed context; spelling: (zeros, ones) by
    order and slot.
    """

    codes: np.ndarray
    plain: np.ndarray
    recent: np.ndarray
    spelling: np.ndarray

    def code_log10(self, own: Tokens, guess: np.ndarray, sure: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """log10 probability of each token's code.

        guess is the code that the last two words suggest, sure the share of
        cases in which it should be right, and gate the set of weights.
        """
        code, contexts, found = code_of(own.words), own.recent() << CODE_BITS, np.ones(len(own.words))
        rows = int(own.row[-1]) + 1
        weights = np.tile(START, (rows, 1, 1)).reshape(-1, START.shape[1])
        firmness = np.full(weights.shape, INERTIA)
        step = np.log2(own.place // FIRST_STEP + 1).astype(np.int64)
        order = np.argsort(step, kind="stable")
        edges = np.searchsorted(step[order], np.arange(step.max() + 2))
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            slope = np.zeros(weights.shape)
            for i in range(first, last, CHUNK):
                now = order[i : min(i + CHUNK, last)]
                mine = own.row[now] * len(START) + gate[now]
                found[now], gain, bend = self.read(code[now], contexts[:, now], guess[now], sure[now], weights[mine].T.astype(np.float32))
                for k in range(len(gain)):
                    slope[:, k] += np.bincount(mine, gain[k], len(weights))
                    firmness[:, k] += np.bincount(mine, bend[k], len(weights))
            weights += slope / firmness / 2
        return np.log10(found)

    def read(self, code: np.ndarray, contexts: np.ndarray, guess: np.ndarray, sure: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of each code, and the slope and curvature of its logarithm by each weight."""
        x, chance = np.zeros(weights.shape, np.float32), np.ones(len(code))
        gain, bend = np.zeros_like(x), np.zeros_like(x)
        guessed = np.flatnonzero(sure)
        guess, odds = guess[guessed], sure[guessed] / (1 - sure[guessed])
        for depth in range(CODE_BITS):
            node = 1 << depth | code >> (CODE_BITS - depth)
            sign = ((code >> (CODE_BITS - 1 - depth) & 1) * 2 - 1).astype(np.float32)
            x[0] = self.plain[node]
            for k in range(RECENT):
                x[k + 1] = self.recent[k][contexts[k] | node]
            # While the guess agrees with all bits so far, a wrong one would go on agreeing by chance half of the time.
            agrees = (1 << depth | guess >> (CODE_BITS - depth)) == node[guessed]
            x[-1, guessed] = np.log1p(odds * 2.0 ** (depth + 1)) * agrees * ((guess >> (CODE_BITS - 1 - depth) & 1) * 2 - 1)
            right = 1 / (1 + np.exp(-np.clip(np.einsum("kn,kn->n", weights, x) * sign, -16, 16)))
            chance *= right
            gain += (1 - right) * sign * x
            bend += right * (1 - right) * x * x
        return chance, gain, bend


def counted(texts: DataFrame) -> Model:
    """The model's tables over all tokens of these texts."""
    sizes = [RECENT << CONTEXT_BITS + CODE_BITS, ORDERS * (2 << TABLE_BITS)]
    parts = 16

    def tables(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return flat[: sizes[0]].reshape(RECENT, -1), flat[sizes[0] :].reshape(ORDERS, -1)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, any_text = np.zeros(sum(sizes), np.uint32), False
        recent, spelling = tables(flat)
        for batch in batches:
            for part in slices(batch.column(0), 2 << 20):
                own, any_text = tokens(part), True
                for k, places in enumerate(own.recent() << CODE_BITS | code_of(own.words)):
                    np.add.at(recent[k], places, np.uint32(1))
                _, first, times = np.unique(own.words, return_index=True, return_counts=True)
                word = own.ends[first] > 0
                count_spelling(spelling, spelling_of(own, first[word]), times[word])
        if any_text:
            counts = [zlib.compress(x.tobytes(), 1) for x in np.array_split(flat, parts)]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(counts, pa.binary())], names=["part", "counts"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(zlib.decompress(x.as_py()), np.uint32).astype(np.float64) for table in parts for x in table.column(1))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([zlib.compress(total.astype(np.float32).tobytes(), 1)], pa.binary())], names=["part", "counts"])

    flat = np.zeros(sum(sizes), np.float32)
    pieces = np.array_split(flat, parts)
    for row in texts.mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, counts binary").toLocalIterator():
        pieces[row.part][:] = np.frombuffer(zlib.decompress(row.counts), np.float32)
    recent, spelling = tables(flat)
    recent = recent.reshape(RECENT, -1, 1 << CODE_BITS)
    codes = recent[0].sum(axis=0, dtype=np.float64)
    plain = node_odds(codes, 0.5)
    rates = (1 / (1 + np.exp(-plain))).astype(np.float32)
    return Model(codes, plain, np.stack([node_odds(table, rates).ravel() for table in recent]), spelling)


def compressed(docs: DataFrame) -> DataFrame:
    """docs with its column text, the last one, as compressed bytes, which halves what a shuffle writes; null becomes empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([zlib.compress((x.as_py() or "").encode(), 1) for x in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema.fields[:-1])
    return docs.mapInArrow(run, f"{kept}, text binary")


def restored(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    return pa.array([zlib.decompress(x.as_py()) for x in texts], pa.large_binary()).cast(pa.large_string())


def planes(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed rows with the first bytes of all numbers together, then the second ones and so on, which compresses well."""
    for row in rows:
        size = width(row.column(0)[0].as_py())
        turned = [pa.array([np.frombuffer(c[0].as_py(), np.uint8).reshape(-1, size).T.tobytes()], pa.binary()) for c in row.columns[2:]]
        yield pa.RecordBatch.from_arrays([*row.columns[:2], *turned], names=row.schema.names)


def width(bucket: int) -> int:
    """Bytes of a bucket's numbers: words have 64-bit keys and counts, sequences 32-bit ones."""
    return 8 if bucket >= 0 else 4


def numbers(bucket: int, data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(width(bucket), -1).T.tobytes(), kind)


def rows_of(packed_rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(bucket, block, keys, values) of each row that went through `planes`."""
    for bucket, block, keys, values in zip(*(packed_rows.column(c).to_pylist() for c in ("bucket", "block", "keys", "values")), strict=True):
        kinds = (np.uint64, np.int64) if bucket >= 0 else (np.uint32, np.uint32)
        yield bucket, block, numbers(bucket, keys, kinds[0]), numbers(bucket, values, kinds[1])


def corpus_counts(blocked: DataFrame, blocks: int) -> DataFrame:
    """Packed rows that tell each block what the training texts say of its tokens; blocked: block, learn, text.

    Buckets from 0 hold the training count of each word. Buckets below 0 hold,
    for each two words in a row, the code that follows most often, how often it
    does, and how often the two occur. Rows with block -1 hold a bucket's number
    of tokens, of distinct tokens, and of those that occur once.
    """

    def own(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = [(np.array([END]), np.zeros(1, np.int64))], [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool))]
        for batch in batches:
            learn = np.asarray(batch.column("learn")).astype(bool)
            for part in slices(restored(batch.column("text"))):
                own = tokens(part)
                training = learn[part.first : part.first + part.rows][own.row]
                found, where = np.unique(own.words, return_inverse=True)
                words.append((found, np.bincount(where, training, len(found)).astype(np.int64)))
                pairs.append((own.sequences() | code_of(own.words).astype(np.uint64), training.astype(np.int64), ~training))
        keys, counts, _ = summed(*map(np.concatenate, zip(*words, strict=True)))
        yield from planes(by_bucket((keys % np.uint64(blocks)).astype(np.int64), key[0].as_py(), keys, counts))
        keys, training, held = map(np.concatenate, zip(*pairs, strict=True))
        if len(keys):
            keys, counts, where = summed(keys, training)
            asked = np.bincount(where, held, len(keys)) > 0
            values = np.minimum(counts, (1 << 19) - 1) << (CODE_BITS + 1) | asked.astype(np.int64) << CODE_BITS | (keys & LOW).astype(np.int64)
            yield from planes(by_bucket(sequence_bucket(keys, blocks), key[0].as_py(), (keys >> np.uint64(32)).astype(np.uint32), values.astype(np.uint32)))

    def total(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row[1:] for batch in batches for row in rows_of(batch)]
        yield from planes((known_words if key[0].as_py() >= 0 else followers)(key[0].as_py(), rows))

    return blocked.groupBy("block").applyInArrow(own, PACKED).groupBy("bucket").applyInArrow(total, PACKED)


def sequence_bucket(sequences: np.ndarray, blocks: int) -> np.ndarray:
    return -1 - (sequences >> np.uint64(CODE_BITS)).astype(np.int64) % blocks


def known_words(bucket: int, rows: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Each block's words with their counts in all blocks, and the bucket's sums."""
    keys, counts, where = summed(np.concatenate([k for _, k, _ in rows]), np.concatenate([c for _, _, c in rows]))
    at = 0
    for block, k, _ in rows:
        yield packed(bucket, block, k, counts[where[at : at + len(k)]])
        at += len(k)
    yield packed(bucket, -1, keys[:0], np.array([counts.sum(), (counts > 0).sum(), (counts == 1).sum()]))


def followers(bucket: int, rows: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Each block's sequences with their likeliest code; those seen once only where a held-out text asks for them."""
    keys, values = np.concatenate([k for _, k, _ in rows]).astype(np.uint64), np.concatenate([v for _, _, v in rows]).astype(np.int64)
    pairs, counts, _ = summed(keys << np.uint64(CODE_BITS) | (values.astype(np.uint64) & LOW), values >> (CODE_BITS + 1))
    first = np.flatnonzero(np.append(True, np.diff(pairs >> np.uint64(CODE_BITS)) > 0))
    every = np.add.reduceat(counts, first)
    # The largest count; of equal ones, the smallest code.
    best = np.maximum.reduceat(counts << CODE_BITS | (LOW - (pairs & LOW)).astype(np.int64), first)
    code, most = int(LOW) - (best & int(LOW)), best >> CODE_BITS
    scale = np.minimum(1.0, 1023 / np.maximum(every, 1))
    found = code | (most * scale).astype(np.int64) << CODE_BITS | (every * scale).astype(np.int64) << (CODE_BITS + 10)
    distinct = pairs[first] >> np.uint64(CODE_BITS)
    for block, k, v in rows:
        new = np.flatnonzero(np.append(True, np.diff(k.astype(np.int64)) != 0))
        asked = np.maximum.reduceat(v >> CODE_BITS & 1, new)
        at = np.searchsorted(distinct, k[new].astype(np.uint64))
        keep = (every[at] > 1) | ((every[at] == 1) & (asked == 1))
        if keep.any():
            yield packed(bucket, block, k[new][keep], found[at[keep]].astype(np.uint32))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, the sum of each one's counts, and the place of every given key among them."""
    order = np.argsort(keys, kind="stable")
    first = np.append(True, np.diff(keys[order]) > 0)
    where = np.empty(len(keys), np.int64)
    where[order] = np.cumsum(first) - 1
    return keys[order][first], np.add.reduceat(counts[order], np.flatnonzero(first)), where


def known_sequences(rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of bucket and sequence, and what `followers` found for each; one entry at least."""
    found = [(k.astype(np.uint64) | np.uint64(-1 - bucket << 32), v) for bucket, _, k, v in rows if bucket < 0]
    keys = np.concatenate([np.array([TEXT_START]), *(k for k, _ in found)])
    order = np.argsort(keys)
    return keys[order], np.concatenate([np.zeros(1, np.uint32), *(v for _, v in found)])[order].astype(np.int64)


def guesses(own: Tokens, learnt: np.ndarray, known: tuple[np.ndarray, np.ndarray], blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the code that its last two words suggest, how sure that is, and the set of weights.

    A training text's own occurrence doesn't count.
    """
    sequences = own.sequences()
    wanted = (-1 - sequence_bucket(sequences, blocks)).astype(np.uint64) << np.uint64(32) | sequences >> np.uint64(32)
    at = np.searchsorted(known[0], wanted)
    found = np.where(known[0][at] == wanted, known[1][at], 0)
    code, most, every = found & int(LOW), found >> CODE_BITS & 1023, found >> (CODE_BITS + 10)
    most = np.maximum(most - (learnt & (code == code_of(own.words))), 0)
    every = np.maximum(every - learnt, 0)
    return code, most / (every + 1.0), np.minimum(np.where(most > 0, every, 0), 2)


def new_word_log10(spelling: np.ndarray, lacking: int) -> np.ndarray:
    """log10 probability of each new word among all new ones, from that of its spelling."""
    return np.log10((10.0**spelling + 1 / max(lacking, 1)) / 2)


def score(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of docs by a model learnt from the rows that are not held out.

    Returns key, held_out, n_tokens, n_known (tokens with a training count),
    train_tokens, base_score and score (log10 probability of the text's tokens
    by their smoothed counts alone, and by the model), and bits_per_byte. A null
    or empty text is one token, its end; bits_per_byte is null there. Repeated
    rows are scored, and learnt from, each time. Without training rows every
    token is new.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = spark.sparkContext.broadcast(counted(docs.where("not held_out").select("text")))
    blocked, blocks = in_blocks(docs, "id", "text")
    counts = written(corpus_counts(compressed(blocked.select("block", (~F.col("held_out")).alias("learn"), "text")), blocks), "corpus-counts")
    sums = [numbers(0, r["values"], np.int64) for r in counts.where("block < 0").select("values").toLocalIterator()]
    n, distinct, once = np.sum(sums, axis=0).tolist() if sums else [0] * 3
    new = min(max(once / n, 1e-6), 0.5) if n else 1.0

    def judge(texts: pa.Table, known: pa.Table) -> pa.Table:
        rows = [*rows_of(known)]
        keys, counts, _ = summed(*(np.concatenate([row[i] for row in rows if row[0] >= 0]) for i in (2, 3)))
        sequences = known_sequences(rows)
        held = np.asarray(texts.column("held_out")).astype(bool)
        out = np.zeros((5, len(texts)))
        for part in slices(restored(texts.column("text"))):
            words, mine = tokens(part), slice(part.first, part.first + part.rows)
            times = counts[np.searchsorted(keys, words.words)]
            seen = times > 0
            found = model.value.code_log10(words, *guesses(words, ~held[mine][words.row], sequences, blocks))
            same_code = model.value.codes[code_of(words.words)]
            found += np.log10(np.maximum(times, 1) / np.maximum(same_code, 1)) + np.log10(max(1 - new, 1e-300))
            fresh, where = np.unique(words.words[~seen], return_inverse=True)
            if len(fresh):
                first = np.flatnonzero(~seen)[np.unique(where, return_index=True)[1]]
                found[~seen] = np.log10(new) + new_word_log10(spelling_log10(model.value.spelling, spelling_of(words, first)), once)[where]
            for i, values in enumerate((None, seen, np.log10(times + 1.0), found)):
                out[i, mine] = np.bincount(words.row, values, part.rows)
            out[4, mine] = np.diff(part.bounds)
        names = ["n_tokens", "n_known", "log_counts", "score", "n_bytes"]
        columns = [pa.array(v.astype(np.int64) if name[0] == "n" else v) for name, v in zip(names, out, strict=True)]
        return pa.table([texts.column("id"), texts.column("held_out"), *columns], names=["id", "held_out", *names])

    kind = docs.schema["id"].dataType.simpleString()
    scored = (
        compressed(blocked.select("block", "id", "held_out", "text")).groupBy("block")
        .cogroup(counts.where("block >= 0").groupBy("block"))
        .applyInArrow(judge, f"id {kind}, held_out boolean, n_tokens long, n_known long, log_counts double, score double, n_bytes long")
    )
    base = F.col("log_counts") - F.col("n_tokens") * F.lit(float(np.log10(n + distinct + 1)))
    return scored.select(
        F.col("id").alias(key), "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score", (-F.col("score") / float(np.log10(2)) / F.nullif("n_bytes", F.lit(0))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the documents table, learnt from six sevenths of it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
