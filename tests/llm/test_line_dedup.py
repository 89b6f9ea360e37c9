"""Line dedup against a plain dictionary of lines, and the reversible index."""

import hashlib
import re

import numpy as np

from parcelflow.llm import line_dedup
from parcelflow.llm.cuckoo import CuckooFilter
from parcelflow.llm.line_dedup import LineIndex, drop_repeated_lines, line_dedup_report, references


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def brute(rows):
    """(doc_id, number of lines, dropped lines, remaining text) by row."""
    first, holders = {}, {}
    last = 2**63 - 1
    for doc, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(k, set()).add(last if doc is None else doc)
            first[k] = min(holders[k])
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        own = last if doc is None else doc
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or first[key(x)] == own]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


LINE = "a Shared notice line"
ROWS = [
    (5, f"{LINE}\nown words here\n{LINE}"),
    (3, f"  {LINE.upper()}\t\nshort\n{LINE}\n"),
    (9, f"short\n\x0b{LINE}\r\n\n"),
    (9, f"{LINE}\nonly in nine"),
    (None, LINE),
    (None, "éééééééééé"),
    (7, "ÉÉÉÉÉÉÉÉÉÉ\néééééééééé\nééééééééé"),
    (8, "ééééééééé"),
    (1, None),
    (2, ""),
    (4, "\n\n"),
    (6, "x" * 300_000 + "\n" + LINE),
]


def test_matches_dictionary(spark):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, line int")
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns
    expected = [(d, t if t is None else kept) for (d, t), (_, _, _, kept) in zip(ROWS, brute(ROWS), strict=True)]
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(expected, key=str)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_report_over_tables(spark, tables):
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    expected = [(d, n, gone, hashlib.sha256(t.encode()).hexdigest()) for d, n, gone, t in brute([tuple(r) for r in rows])]
    got = [tuple(r) for r in line_dedup_report(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(r[2] for r in got)


def test_documents_come_and_go(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 4)
    docs = spark.createDataFrame([r for r in ROWS if r[0] != 9], "doc_id long, text string")
    more = spark.createDataFrame([r for r in ROWS if r[0] == 9], docs.schema)
    pairs = lambda index: {tuple(r) for r in index.references.collect()}
    small = LineIndex.of(references(docs))
    full = small.add(more).add(more)
    assert pairs(full) == pairs(LineIndex.of(references(docs.union(more)))) and full.references.count() == len(pairs(full))
    back = full.remove(more.select("doc_id"))
    assert pairs(back) == pairs(small)
    lines = back.references.select("line").distinct()
    assert back.probably_known(lines).count() == lines.count()
    assert back.probably_known(references(more).select("line").distinct()).count() < references(more).select("line").distinct().count()
    later = spark.createDataFrame([(10, f"{LINE}\nown words here\nnew words here"), (2, LINE)], docs.schema)
    assert {r.text for r in drop_repeated_lines(later, small).collect()} == {"new words here", LINE}


def test_batch_that_is_not_in_the_index(spark):
    docs = spark.createDataFrame([(3, f"{LINE}\nown words here")], "doc_id long, text string")
    batch = spark.createDataFrame([(5, f"{LINE}\nnew to the index"), (4, "new to the index"), (1, LINE)], docs.schema)
    index = LineIndex.of(references(docs))
    expected = {(5, ""), (4, "new to the index"), (1, LINE)}
    assert {tuple(r) for r in drop_repeated_lines(batch, index).collect()} == expected
    assert {tuple(r) for r in drop_repeated_lines(batch, index.add(batch)).collect()} == expected


def test_filters_screen_a_corpus_without_index(spark, monkeypatch):
    screened, screen = [], LineIndex.probably_known

    def recorded(index, lines):
        known = screen(index, lines)
        screened.append((lines.count(), known.count()))
        return known

    monkeypatch.setattr(LineIndex, "probably_known", recorded)
    docs = spark.createDataFrame([(i, f"{LINE}\nwords of document {i}") for i in range(100)], "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(docs).orderBy("doc_id").collect()][1:] == [f"words of document {i}" for i in range(1, 100)]
    [(asked, known)] = screened
    assert asked > 40 and known < 5


def test_cuckoo_filter():
    rng = np.random.default_rng(3)
    keys = np.unique(rng.integers(-(2**63), 2**63 - 1, 50_000))
    kept = CuckooFilter(len(keys))
    assert kept.insert(keys) and kept.contains(keys).all()
    assert kept.contains(keys + 1).mean() < 0.001
    kept.remove(keys[::2])
    assert kept.contains(keys[1::2]).all() and kept.contains(keys[::2]).mean() < 0.001
    assert not CuckooFilter(10).insert(keys)
