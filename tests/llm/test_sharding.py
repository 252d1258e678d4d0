import zlib
from collections import defaultdict

from meterflow.llm import sharding
from tests.llm.rows import SCHEMA, documents


def test_shards_are_contiguous_balanced_and_gapless(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PARTITION_ROWS", 7)
    rows = [(i, "s", "é" * (i % 90)) for i in range(3000)] + [(5, "s", "again"), (5, "s", "again"), (None, "s", None)]
    found = sharding.shard_by_bytes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r["size"], r.text_crc32) for r in found) == sorted((k or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, _, t in rows)
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(16))
    total, last = sum(r["size"] for r in found), -1
    for shard in range(16):
        own = sorted(shards[shard], key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        keys = [-1 if r.doc_id is None else r.doc_id for r in own]
        assert keys == sorted(keys) and keys[0] >= last
        last = keys[-1]
        assert abs(sum(r["size"] for r in own) - total / 16) <= 181


def test_few_rows_and_empty_table(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    assert {r.shard for r in sharding.shard_by_bytes(docs.where("doc_id = 75")).collect()} == {8}
    assert sharding.shard_by_bytes(docs.limit(0)).count() == 0
