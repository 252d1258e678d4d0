"""Small documents for the tests of the corpus operators. All texts are made up."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "só", "ti", "za") for b in ("", "n", "ri", "sto", "vé", "mo", "Da")]


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(text: str, seed: int, changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def documents() -> list[tuple[int, str | None, str | None]]:
    """(doc_id, source, text): copies, near copies, nulls, empty, blank and very long texts."""
    base, long = sentence(1, 120), sentence(2, 30_000)
    rows = [(10 + i, "a.example", edited(base, i, i % 12)) for i in range(40)]
    rows += [(60 + i, "b.example", base) for i in range(8)]
    rows += [(70, "a.example", None), (71, None, ""), (72, "a.example", " \n\t "), (73, None, "one"), (74, "c.example", "ONE"), (75, "c.example", "two words")]
    rows += [(80, "b.example", long), (81, None, edited(long, 5, 300)), (82, "b.example", long[: len(long) // 2])]
    rows += [(100 + i, f"{i % 5}.example", sentence(100 + i, 5 + i * 3) + "\n" + sentence(1, 25)) for i in range(40)]
    return rows


SCHEMA = "doc_id long, source string, text string"
