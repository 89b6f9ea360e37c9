"""Near-duplicate groups against all-pairs comparison of full shingle sets."""

import random
import re

import pytest

from parcelflow.llm import near_dedup
from parcelflow.llm.components import connected_components
from parcelflow.llm.near_dedup import drop_near_duplicates, near_duplicate_report, near_duplicates


def shingle_set(text, k):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))) if w else frozenset()


def brute(rows, k, percent):
    sets = [shingle_set(t, k) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    seen = {}
    for i, s in enumerate(sets):
        if s in seen:
            group[i] = seen[s]
        elif s:
            for other, j in seen.items():
                if percent * max(len(s), len(other)) <= 100 * min(len(s), len(other)):
                    common = len(s & other)
                    if 100 * common >= percent * (len(s) + len(other) - common):
                        a, b = sorted((root(i), root(j)))
                        group[b] = a
            seen[s] = i
    lowest = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            lowest[root(i)] = min(doc, lowest.get(root(i), doc))
    out = []
    for i, (doc, _) in enumerate(rows):
        component = lowest.get(root(i)) if sets[i] else doc
        out.append((doc, len(sets[i]), component, doc == component))
    return out


def made_rows():
    """Invented texts: families of near copies with more and more changed words, copies and odd rows."""
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n "), (4, "a b"), (5, "A  B"), (6, "a"), (None, "a"), (7, "x " * 30_000)]
    for family in range(4):
        base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        for n in range(60):
            words = list(base)
            for _ in range(rng.randrange(12)):
                words[rng.randrange(len(words))] = f"v{rng.randrange(10**6)}"
            rows.append((1000 - family * 100 - n, " ".join(words)))
    return rows + rows[-3:] + [(None, rows[-1][1]), (2000, rows[-1][1])]


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SETS, 25])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", block)
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_shingles int")
    got = [tuple(r) for r in near_duplicates(docs, 3, 85).drop("row_key").collect()]
    assert sorted(got, key=str) == sorted(brute(rows, 3, 85), key=str)


def test_one_of_each_group_stays(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row_key int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.where("doc_id is not null").collect()) == sorted(
        (d, t) for (d, t), r in zip(rows, brute(rows, 5, 80), strict=True) if r[3] and d is not None
    )


def test_components(spark):
    rng = random.Random(1)
    path = [(i, i + 1) for i in range(40)]
    star = [(100, rng.randrange(100, 400)) for _ in range(300)]
    edges = path + star + [(500, 500)]
    rng.shuffle(edges)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {b: 100 for _, b in star if b != 100}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_report_over_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    got = [tuple(r) for r in near_duplicate_report(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(brute([tuple(r) for r in docs.collect()], 3, 85), key=str)
