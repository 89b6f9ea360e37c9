"""Quality rules and the quality classifier: exact counts, and accuracy on held-out labels."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from parcelflow.llm.boosting import fit
from parcelflow.llm.quality_classifier import quality_score_report, score_quality
from parcelflow.llm.quality_rules import document_quality_report, drop_low_quality, judge_documents


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + j for i, r in enumerate(runs) if often[r] > 1 for j in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


ODD = [(1, None), (2, ""), (3, " \x0b\n\n"), (None, "a b"), (4, "x " * 50_000), (4, "é# " + "own words in a line " * 3), (5, "l\nl\n l\nl")]


def test_counts(spark):
    docs = spark.createDataFrame([(*r, 1) for r in ODD], "doc_id long, text string, score int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = [tuple(r)[:7] for r in judge_documents(docs, labels).collect()]
    assert sorted(got, key=str) == sorted([(d, *counts(t)) for d, t in ODD], key=str)
    assert drop_low_quality(docs.limit(0), labels).count() == 0
    assert drop_low_quality(docs, labels).columns == docs.columns


def test_rules_over_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    judged = document_quality_report(spark, tables).collect()
    expected = [(r.doc_id, *counts(r.text)) for r in docs.collect()]
    assert sorted((tuple(r)[:7] for r in judged), key=str) == sorted(expected, key=str)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect() if r.quality is not None}
    right = [r.kept == bool(labels[r.doc_id]) for r in judged if r.doc_id in labels and not r.base_failed]
    assert np.mean(right) > 0.97
    kept = drop_low_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    assert kept.count() == sum(r.kept for r in judged)


@pytest.mark.parametrize("quality", [0, 1])
def test_labels_of_one_kind_reject_nothing(spark, quality):
    text = "each of these words stands here once , and there are enough of them"
    docs = spark.createDataFrame([(i, f"{text} {i}") for i in range(50)] + [(99, "short")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, quality) for i in (1, 2, 3, 3, None)], "doc_id long, quality int")
    assert drop_low_quality(docs, labels).count() == judge_documents(docs, labels).where("kept").count() == 50


def test_rules_on_held_out_labels(spark, data_root):
    folder = data_root / "sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_documents(docs, labels.where("doc_id % 3 <> 0"), 2000).where("doc_id % 3 = 0 and not base_failed")
    right = judged.join(labels.where("quality is not null"), "doc_id").selectExpr("avg(if(kept = (quality = 1), 1, 0)) AS right").first()
    assert right.right > 0.97


def test_monotonic_features():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 3))
    y = (np.sin(3 * x[:, 0]) + x[:, 1] + rng.normal(0, 0.3, 3000) > 0).astype(float)
    trees = fit(x, y, {0: 1, 1: -1})
    probe = np.repeat(rng.normal(size=(50, 1, 3)), 40, axis=1)
    for j, sign in ((0, 1), (1, -1)):
        moved = probe.copy()
        moved[:, :, j] = np.linspace(-3, 3, 40)
        assert (np.diff(trees.scores(moved.reshape(-1, 3)).reshape(50, 40)) * sign >= -1e-12).all()
    assert ((fit(x, y, {}).scores(x) > 0.5) == y).mean() > 0.9


def test_classifier_on_held_out_labels(spark, tables):
    got = quality_score_report(spark, tables).collect()
    assert len(got) == spark.read.parquet(f"{tables}/documents.parquet").count()
    for r in got:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect() if r.quality is not None}
    right = [r.predicted == labels[r.doc_id] for r in got if r.held_out and r.doc_id in labels]
    assert np.mean(right) > 0.9


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(4, 1), (1, 0), (1, 0), (None, 1), (2, None)]])
def test_classifier_with_few_labels(spark, labels):
    docs = spark.createDataFrame([(*r, 1.0) for r in ODD], "doc_id long, text string, score double")
    scored = score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert score_quality(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int")).count() == 0
