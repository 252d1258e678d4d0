import pytest

from meterflow.llm import blocks, repeated_passages
from tests.llm.rows import SCHEMA, documents, sentence


def brute_force(rows):
    """(n_bytes, spans, kept) by comparing every 50-byte string with all smaller documents."""
    texts = [(float("inf") if key is None else key, (text or "").encode()) for key, _, text in rows]
    first = {}
    for key, data in texts:
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(key, first.get(data[i : i + 50], key))
    out = []
    for key, data in texts:
        covered = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < key:
                covered[i : i + 50] = b"\1" * 50
        runs, start = [], None
        for i, c in enumerate([*covered, 0]):
            if c and start is None:
                start = i
            elif not c and start is not None:
                runs.append((start, i))
                start = None
        out.append((key, len(data), runs, bytes(b for b, c in zip(data, covered, strict=True) if not c)))
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [16 << 20, 20_000])
def test_spans_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(blocks.in_blocks, "__defaults__", (block_bytes,))
    rows = documents() + [(200, "x", "a" * 300), (201, "x", "a" * 49), (202, "x", "b" + "a" * 120 + "c"), (203, "x", "ab" * 90), (204, "x", "ba" * 90)]
    rows += [(300 + i, "x", sentence(300 + i, 20) + sentence(9, 12)[i % 5 :] + sentence(400 + i, 20)) for i in range(60)]
    rows += [(15, "x", sentence(9, 12)), (15, "x", sentence(9, 12)), (None, "x", sentence(9, 12)), (None, "x", "z" * 60)]
    found = repeated_passages.find_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted((float("inf") if r.doc_id is None else r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found)
    assert got == brute_force(rows)


def test_empty_table(spark):
    assert repeated_passages.find_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
