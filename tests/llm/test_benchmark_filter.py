"""Benchmark decontamination against a word-by-word search."""

import hashlib
import re

import pytest

from parcelflow.llm import benchmark_filter
from parcelflow.llm.benchmark_filter import benchmark_overlap, benchmark_overlap_report, drop_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, k=10):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for window in {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} - {()}:
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(found)


TEN = "one two three four five six seven eight nine ten"
ITEMS = [(3, TEN + " eleven"), (20, f"{TEN} Other"), (7, "Kurz, é!"), (8, ""), (9, None), (None, "nul id"), (3, TEN + " eleven")]
DOCS = [
    (1, f"Start {TEN.upper()} eleven one two"),
    (1, "two three four five six seven eight nine ten eleven"),
    (2, "two three four five six seven eight nine ten one"),
    (3, None),
    (4, ""),
    (None, f"x-{TEN.replace(' ', '/')}\n{TEN}"),
    (5, "kurz É kurz é kurz é"),
    (6, "a nul ID b"),
    (7, "z " * 50_000 + TEN),
]


@pytest.mark.parametrize("block", [benchmark_filter.BLOCK_BYTES, 60])
def test_overlap_matches_search(spark, monkeypatch, block):
    monkeypatch.setattr(benchmark_filter, "BLOCK_BYTES", block)
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, n_words string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(docs, bench).collect()]
    expected = [(d, *brute(t, ITEMS)) for d, t in DOCS]
    assert sorted(got, key=str) == sorted(expected, key=str)
    clean = drop_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in clean.collect()) == sorted((d, t) for d, t in DOCS if not brute(t, ITEMS)[1])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(docs, bench).count() == 0
    full = spark.createDataFrame([(1, "a b")], docs.schema)
    assert benchmark_overlap(full, bench).first().n_hit == 0


def test_report_over_tables(spark, tables):
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    grams = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            grams.setdefault(tuple(w[i : i + 10]), set()).add(item)
    sizes = {len(g) for g in grams}
    expected = []
    for d, text in docs:
        own, hit, found = words(text), set(), set()
        for k in sizes:
            for i in range(len(own) - k + 1):
                if ids := grams.get(tuple(own[i : i + k])):
                    hit |= set(range(i, i + k))
                    found |= {str(x) for x in ids if x is not None}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((d, len(own), len(hit), len(found), digest, bool(hit)))
    got = [tuple(r) for r in benchmark_overlap_report(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(r[2] for r in got)
