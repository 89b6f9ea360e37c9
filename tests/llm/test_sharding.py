"""Shards of equal bytes."""

import zlib
from collections import Counter, defaultdict

from parcelflow.llm.sharding import assign_shards, shard_report


def check(rows, placed, n_shards):
    expected = Counter((d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in placed) == expected
    shards = defaultdict(list)
    for r in placed:
        shards[r.shard].append(r)
    assert set(shards) <= set(range(n_shards))
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    sizes = [sum(r.size for r in shards[i]) for i in range(n_shards)]
    even, largest = sum(sizes) / n_shards, max(r.size for r in placed)
    assert max(abs(s - even) for s in sizes) <= largest + 0.05 * even


def test_hot_text_and_odd_rows(spark):
    rows = [(i, f"text {i} " * (i % 50)) for i in range(2000)] + [(i, "the same text") for i in range(5000)]
    rows += [(None, None), (None, None), (1, ""), (2, "é" * 5000)]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, shard int")
    check(rows, assign_shards(docs, 7).collect(), 7)
    assert assign_shards(docs.limit(0), 7).count() == 0


def test_small_groups_stay_together_beside_a_hot_text(spark):
    rows = [(i, f"text {i % 2000}") for i in range(6000)] + [(i, "the same text") for i in range(6000)]
    placed = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    check(rows, placed, 7)
    shards = defaultdict(set)
    for r in placed:
        shards[r.text_crc32].add(r.shard)
    assert len(shards.pop(zlib.crc32(b"the same text"))) > 1
    assert [own for own in shards.values() if len(own) > 1] == []


def test_report_over_tables(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    check(rows, shard_report(spark, tables).collect(), 40)
