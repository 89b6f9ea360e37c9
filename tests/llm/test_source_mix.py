"""Source mix: targets against step-by-step sharing, exact word counts, and texts as counted."""

import re
from collections import defaultdict

import pytest

from parcelflow.llm.source_mix import mix_sources, mixed_texts, source_mix_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shared(sizes, weights, budget, most=3):
    """Targets: shares by weight, again and again handing on what is above a source's limit."""
    target = dict.fromkeys(sizes, 0.0)
    open_, left = {s for s in sizes if weights.get(s, 0) > 0}, float(budget)
    while open_ and left > 1e-9:
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_)
        for s in [s for s in open_ if target[s] >= most * sizes[s]]:
            target[s] = float(most * sizes[s])
            open_.discard(s)
    return target


def check(rows, weights, budget=None):
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    target = shared(sizes, weights, sum(sizes.values()) if budget is None else budget)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source], abs=1e-6, rel=1e-9)
    for source, t in target.items():
        assert abs(taken[source] - t) <= 0.5 + 1e-6
        repeats = {r.taken / r.size for r in rows if r.source == source and r.size}
        assert len([x for x in repeats if x != int(x)]) <= 1  # one document is cut


def test_mix_over_tables(spark, tables):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = source_mix_report(spark, tables).collect()
    assert sorted((r.doc_id, r.size) for r in rows) == sorted((d, len(WORD.findall(r.text or ""))) for d, r in docs.items())
    names = sorted({r.source for r in docs.values()}, key=lambda s: (s is None, (s or "").encode()))
    check(rows, {s: i % 3 + 1 for i, s in enumerate(names)})


# Made-up texts: nulls, blanks, repeated rows, and one source that holds most words.
ROWS = [(1, "a b c", "x"), (1, "a b c", "x"), (2, None, "x"), (3, "", None), (4, " \n\x0b", ""), (None, "é ü", None), (None, "é ü", None)]
ROWS += [(i, "w " * (i % 50), "big") for i in range(10, 400)] + [(5, "  one word\r\n two  ", "y")]


@pytest.mark.parametrize("budget", [None, 0, 1, 57, 9000, 10**7])
def test_odd_rows(spark, budget):
    docs = spark.createDataFrame([(*r, 1, "k") for r in ROWS], "doc_id long, text string, source string, size int, target string")
    weights = {"x": 2.0, None: 1.0, "big": 0.5, "y": 3.0, "absent": 9.0}
    given = spark.createDataFrame([*weights.items(), ("x", -4.0), ("y", None)], "source string, weight double")
    rows = mix_sources(docs, given, budget=budget).collect()
    assert len(rows) == len(ROWS)
    check(rows, weights, budget)
    again = mix_sources(docs.repartition(7, "text"), given, budget=budget).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))

    words = defaultdict(int)
    source = defaultdict(list)
    for r in ROWS:
        source[r[0], r[2]].append(r[1])
    for r in mixed_texts(docs, given, budget=budget).collect():
        assert r.n_words == len(WORD.findall(r.text)) > 0
        assert any((t or "").strip(" \t\n\x0b\x0c\r").startswith(r.text.strip(" \t\n\x0b\x0c\r")) for t in source[r.doc_id, r.source])
        words[r.source] += r.n_words
    taken = defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
    assert dict(words) == {s: n for s, n in taken.items() if n}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    weights = spark.createDataFrame([], "source string, weight double")
    assert mix_sources(docs, weights).count() == 0
    full = spark.createDataFrame([(1, "a b", "x")], docs.schema)
    assert [r.taken for r in mix_sources(full, weights).collect()] == [0]
