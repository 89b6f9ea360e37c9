"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

from parcelflow.llm import ranked_search
from parcelflow.llm.ranked_search import benchmark_search_report, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, k=10):
    """(item_id, rank, doc_id, score) by scoring every document for every item."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item_id, text in {*items}:
        scored = []
        for doc_id, c in counts:
            score = 0
            for t in {*terms(text)} & c.keys():
                m = 10 + 90 * c.total() * n_docs // n_terms
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score:
                scored.append((-score, doc_id is None, doc_id or 0))
        found += [(item_id, i, None if no_id else d, -s) for i, (s, no_id, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=str)


def test_search_over_tables(spark, tables):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{tables}/{t}.parquet").select(c, "text").collect()] for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = sorted((tuple(r) for r in benchmark_search_report(spark, tables).collect()), key=str)
    assert got == expected(docs, items)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 60)
    rng = random.Random(3)
    words = ["a", "B", "über", "3", "x_y", "don't", " ", "日本", "ZZ", "q"]
    text = lambda n: " ".join(rng.choices(words, range(1, 11), k=rng.randrange(n)))
    docs = [(i, text(40)) for i in range(300)] + [(None, "a über"), (None, "a über"), (5, None), (6, ""), (7, "zz " * 50_000), (8, "only once")]
    docs += [(400 + i, "q 3 a") for i in range(200)]
    items = [(i, text(8)) for i in range(30)] + [(3, "zz"), (4, "zz"), (4, "zz"), (None, "once b"), (50, None), (51, ""), (52, "unknown !")]
    given = spark.createDataFrame([(*d, 1.5, "r") for d in docs], "doc_id long, text string, score double, rank string").repartition(3)
    queries = spark.createDataFrame([(*i, 0) for i in items], "item_id int, text string, doc_id int")
    for k, postings in ((10, 1 << 20), (3, 200)):
        monkeypatch.setattr(ranked_search, "SEGMENT_POSTINGS", postings)
        got = sorted((tuple(r) for r in search(given, queries, k).collect()), key=str)
        assert got == expected(docs, items, k)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "b c")], "item_id string, text string")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search(docs, items).collect()] == [("q", 1, 1)]
