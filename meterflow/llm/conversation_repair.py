"""Conversations put back into turns: an optional system message, then user and assistant in turn.

A weighted grammar derives every sequence of turns from the messages there are
and the edits that lead to a legal conversation. A nonterminal (p, q) stands for
messages that take a conversation from state p to state q; its rules are

    (p, q) -> (p, r) (r, q)          two neighbouring spans
    (p, q) -> message                kept, given another role, or deleted
    (p, q) -> nothing                or messages inserted there

Spans are parsed bottom-up by length, as in CYK parsing, each keeping for every
nonterminal the least (cost, edits). Any cut of a span gives the same result
here, since every state can stand between two spans, so a span is cut only once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.linking import written

#: What each edit costs. A truncated message that is not deleted adds one.
KEEP, REROLE, INSERT, DELETE, TRUNCATED = 0, 2, 2, 3, 1
#: The state after a message with this initial: at the start, after a system message, after a user's, after an answer.
NEXT = {("start", "s"): "system", ("start", "u"): "asked", ("system", "u"): "asked", ("asked", "a"): "answered", ("answered", "u"): "asked"}
STATES = ("start", "system", "asked", "answered")
COMPLETE = ("start", "answered")
LEGAL = {"su", "ua", "au"}
#: Parses of spans up to this long are remembered: short ones recur all the time.
REMEMBERED = 8
VISIBLE, FULL_STOP = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*$"

Cells = dict[tuple[str, str], tuple[int, str]]


def least(cells: Iterable[tuple[tuple[str, str], tuple[int, str]]]) -> Cells:
    """The least (cost, edits) of each nonterminal."""
    best: Cells = {}
    for pair, found in cells:
        if pair not in best or found < best[pair]:
            best[pair] = found
    return best


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together."""
    return least(((p, q), (c + d, x + y)) for (p, r), (c, x) in left.items() for (s, q), (d, y) in right.items() if r == s)


@functools.cache
def nothing() -> Cells:
    """The empty span, closed under insertion."""
    cells = {(s, s): (0, "") for s in STATES}
    one = cells | {(p, q): (INSERT, "I") for (p, initial), q in NEXT.items() if initial != "s"}
    return joined(joined(one, one), one)


@functools.cache
def message(initial: str, fault: str) -> Cells:
    """One message with this initial of its role and fault ('x' must go, 't' truncated, '.' none), and insertions around it."""
    edits = [((s, s), (DELETE, "D")) for s in STATES]
    if fault != "x":
        more = TRUNCATED if fault == "t" else 0
        edits += [((p, q), (KEEP + more, "K")) for (p, own), q in NEXT.items() if own == initial]
        edits += [((p, q), (REROLE + more, "R")) for (p, other), q in NEXT.items() if other != "s"]
    return joined(joined(nothing(), least(edits)), nothing())


def parse(initials: str, faults: str) -> Cells:
    """The cells of a span: its first half, as long as a power of two allows, and the rest."""
    if len(initials) <= REMEMBERED:
        return parse_short(initials, faults)
    half = 1 << (len(initials) - 1).bit_length() - 1
    return joined(parse(initials[:half], faults[:half]), parse(initials[half:], faults[half:]))


@functools.lru_cache(maxsize=100_000)
def parse_short(initials: str, faults: str) -> Cells:
    if len(initials) == 1:
        return message(initials, faults)
    half = len(initials) // 2
    return joined(parse_short(initials[:half], faults[:half]), parse_short(initials[half:], faults[half:]))


def repair(initials: str, faults: str) -> tuple[int, str]:
    """The least cost of a legal conversation, and its edits in order by their initials (of equals, the first in ASCII)."""
    cells = parse(initials, faults)
    return min(cells["start", state] for state in COMPLETE if ("start", state) in cells)


def made_of(edits: str) -> list[str]:
    """What becomes of each message: K kept, U or A with that role, u or a for one inserted beside it; empty if deleted."""
    made, now, turn = [], "", 0
    odd = (len(edits) - edits.count("D")) % 2  # begins with a system message
    for edit in edits:
        role = "ua"[(turn - odd) % 2]
        now += {"K": "K", "R": role.upper(), "I": role, "D": ""}[edit]
        turn += edit != "D"
        if edit != "I":
            made.append(now)
            now = ""
    made[-1] += now
    return made


PIECES = "conv_id {0}, place long, initials string, faults string"
REPAIRS = "conv_id {0}, place long, made array<string>, illegal long, cost long, audit string"


def in_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Messages of one conversation at successive places as two strings, one letter a message."""
    for batch in batches:
        ids, places, initials, faults = (c.to_pylist() for c in batch.columns)
        starts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1] or places[i] != places[i - 1] + 1] + [len(ids)]
        cuts = list(zip(starts, starts[1:]))
        columns = [[ids[a] for a, _ in cuts], [places[a] for a, _ in cuts], *(["".join(c[a:b]) for a, b in cuts] for c in (initials, faults))]
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns, [batch.schema[0].type, pa.int64(), pa.string(), pa.string()])], names=["conv_id", "place", "initials", "faults"])


def repaired_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each conversation, whose pieces follow each other; its first piece gets the totals."""

    def whole(pieces: list[tuple]) -> Iterator[tuple]:
        initials, faults = "".join(p[2] for p in pieces), "".join(p[3] for p in pieces)
        cost, audit = repair(initials, faults)
        made, at = made_of(audit), 0
        illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        for n, (conversation, place, own, _) in enumerate(pieces):
            yield (conversation, place, made[at : at + len(own)], *((illegal, cost, audit) if n == 0 else (None, None, None)))
            at += len(own)

    def batch_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["conv_id", "place", "made", "illegal", "cost", "audit"])

    pieces: list[tuple] = []
    for batch in batches:
        kind, out = batch.schema[0].type, []
        for piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if pieces and pieces[0][0] != piece[0]:
                out += whole(pieces)
                pieces = []
            pieces.append(piece)
        if out:
            yield batch_of(out, kind)
    if pieces:
        yield batch_of(list(whole(pieces)), kind)


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and its messages after the cheapest repair.

    messages has conv_id, turn, role and text, and is taken in the order of turn
    (nulls first; of equals, by role and text). A message's first fault counts:
    blank (a null text too), duplicate (role and text seen earlier) or truncated
    (no full stop at its end). Blank and duplicate ones are deleted.

    The report has conv_id, gaps (turn numbers missing in between), blank,
    duplicate, truncated, illegal (neighbours that may not follow each other),
    cost and audit (the edits' initials). The messages have conv_id, place, nth,
    role and text, ordered by place and nth; one inserted has an empty text.

    Messages are put in order by range, so a very long conversation is spread
    over tasks. Only one letter for each of its messages comes together.
    """
    kind = messages.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "turn", "role", "text"]
    ordered = messages.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = written(ordered.withColumn("place", F.monotonically_increasing_id()), "conversations")

    text = F.coalesce("text", F.lit(""))
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise(F.lit("-"))
    judged = rows.select(
        "conv_id", "turn", "place", initial.alias("initial"), (~text.rlike(VISIBLE)).alias("is_blank"), (~text.rlike(FULL_STOP)).alias("is_cut")
    )
    # The earliest of equal messages is found before anything is joined, so many copies are no burden.
    same = [F.col("conv_id"), F.sha2(F.to_json(F.struct("role", "text")), 256)]
    firsts = rows.groupBy(*same).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    judged = judged.join(firsts, "place", "left")
    fault = F.when(F.col("is_blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(F.col("is_cut"), "truncated")
    judged = written(judged.select("conv_id", "turn", "place", "initial", fault.alias("fault")), "conversation_faults")

    letter = F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "x").otherwise(".")
    lined_up = judged.select("conv_id", "place", "initial", letter.alias("letter")).repartitionByRange("place").sortWithinPartitions("place")
    pieces = lined_up.mapInArrow(in_pieces, PIECES.format(kind)).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    repairs = written(pieces.mapInArrow(repaired_pieces, REPAIRS.format(kind)), "conversation_repairs")

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counts = judged.groupBy("conv_id").agg(
        gaps.cast("long").alias("gaps"), *[F.count_if(F.col("fault").eqNullSafe(f)).alias(f) for f in ("blank", "duplicate", "truncated")]
    )
    report = counts.join(repairs.where("cost IS NOT NULL").drop("place", "made"), "conv_id")

    made = repairs.select(F.col("place").alias("first"), F.posexplode("made").alias("at", "made")).select((F.col("first") + F.col("at")).alias("place"), "made")
    letters = made.where("made <> ''").select("place", F.posexplode(F.split("made", "")).alias("nth", "letter")).where("letter <> ''")
    own = F.col("letter").isin("K", "U", "A")
    role = F.when(F.col("letter") == "K", F.col("role")).when(F.lower("letter") == "u", "user").otherwise("assistant")
    repaired = rows.join(letters, "place").select("conv_id", "place", "nth", role.alias("role"), F.when(own, F.col("text")).otherwise("").alias("text"))
    return report, repaired
