"""The conversations are made up for the tests."""

import itertools
import random
import re

import pytest

from meterflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(initials, faults, spare=4):
    """Try every sequence of edits."""
    best = None
    for inserted in range(spare):
        for kinds in itertools.product("DKR", repeat=len(initials)):
            for places in itertools.combinations_with_replacement(range(len(initials) + 1), inserted):
                cost, rows, audit = 0, [], ""
                for i in range(len(initials) + 1):
                    audit += "I" * places.count(i)
                    rows += ["ua"] * places.count(i)
                    cost += 2 * places.count(i)
                    if i < len(initials):
                        kind = kinds[i]
                        audit += kind
                        if kind == "D":
                            cost += 3
                            continue
                        rows.append(initials[i] if kind == "K" else "ua")
                        cost += (kind == "R") * 2 + (faults[i] == "t") + (faults[i] == "x") * 1000
                legal = (len(rows) == 0) or any(all(x in r for x, r in zip(want, rows)) for want in ("s" * (len(rows) % 2) + "ua" * (len(rows) // 2),) if len(rows) > 1)
                if legal and (best is None or (cost, audit) < best):
                    best = (cost, audit)
    return best


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5])
def test_the_parse_finds_the_cheapest_edits(n):
    rng = random.Random(n)
    every = list(itertools.product("sua-", repeat=n))
    for initials in every if n < 3 else rng.sample(every, 12):
        faults = "".join(rng.choice("..tx") for _ in range(n))
        assert repair.repair("".join(initials), faults) == cheapest("".join(initials), faults), (initials, faults)


def test_a_long_conversation_is_cut_anywhere_with_the_same_result(monkeypatch):
    rng = random.Random(1)
    initials, faults = ("".join(rng.choice(letters) for _ in range(300)) for letters in ("suuaa-", "...tx"))
    one_by_one = repair.nothing()
    for i, f in zip(initials, faults):
        one_by_one = repair.joined(one_by_one, repair.message(i, f))
    assert repair.parse(initials, faults) == one_by_one


def repaired(df):
    report, messages = repair.repair_conversations(df)
    rows = {}
    for r in messages.orderBy("place", "nth").collect():
        rows.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    return {r.conv_id: r.asDict() for r in report.collect()}, rows


def test_faults_and_repaired_messages(spark):
    rows = [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Hi!  \n"),
        (2, 1, "user", "One?"), (2, 3, "user", "Two?"), (2, 4, "assistant", "3 and"), (2, 4, "assistant", "3 and"),
        (3, None, "user", None), (3, None, None, " "),
        (4, 5, "tool", "Odd."), (4, 9, "assistant", "Even.\x00"),
    ]
    report, messages = repaired(spark.createDataFrame(rows, SCHEMA).withColumn("place", repair.F.lit(0)))
    keys = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {c: tuple(r[k] for k in keys) for c, r in report.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 0, 1, 1, 2, 6, "KIKKD"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (3, 0, 0, 1, 1, 3, "RK"),
    }
    assert messages == {
        1: ["system:Be kind.", "user:Hello?", "assistant:Hi!  \n"],
        2: ["user:One?", "assistant:", "user:Two?", "assistant:3 and"],
        4: ["user:Odd.", "assistant:Even.\x00"],
    }


def test_a_conversation_spread_over_many_tasks(spark):
    rng = random.Random(2)
    rows = [(7, i, rng.choice(["user", "assistant", "system"]), f"{rng.randrange(500)}.") for i in range(3000)]
    rows += [(c, i, "ua"[i % 2] + "x", "same text." if i else "é" * 40_000 + "!") for c in (6, 8) for i in range(40)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report, messages = repaired(spark.createDataFrame(rows, SCHEMA).repartition(9))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    seen, initials, faults = set(), "", ""
    for _, _, role, text in (r for r in rows if r[0] == 7):
        faults += "x" if (role, text) in seen else "."
        seen.add((role, text))
        initials += role[0]
    assert (report[7]["cost"], report[7]["audit"]) == repair.repair(initials, faults)
    assert re.fullmatch("s?(ua)+", "".join(m[0] for m in messages[7]))
    assert report[6]["duplicate"] == report[8]["duplicate"] == 37 and len(messages[6]) == 4


def test_empty_table(spark):
    assert repaired(spark.createDataFrame([], SCHEMA)) == ({}, {})
