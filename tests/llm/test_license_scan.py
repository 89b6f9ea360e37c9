"""Licence search against a word-by-word search of notices and licence texts, also of varied ones."""

import random
import re

from parcelflow.llm.license_scan import MIN_SHARE, PASSAGES, PHRASES, find_licenses, license_report
from parcelflow.llm.license_texts import WHOLE_TEXTS


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(words, phrase):
    return [i for i in range(len(words)) if words[i] == phrase[0] and words[i : i + len(phrase)] == phrase]


def stands(words, template):
    """The largest share of the template's word pairs near a place with all its key phrases."""
    whole, best = split(template), 0
    slack, pairs = len(whole) // 10, set(zip(whole, whole[1:]))
    keys = [split(k) for k in re.findall(r"\[\[(.*?)\]\]", template, re.DOTALL)]
    at = [len(split(template[: m.start()])) for m in re.finditer(r"\[\[", template)]
    found = [[p - a for p in places(words, key)] for key, a in zip(keys, at, strict=True)]
    for start in found[0]:
        if all(any(abs(other - start) <= slack for other in others) for others in found[1:]):
            part = words[max(0, start - slack) : start + len(whole) + slack]
            best = max(best, len(pairs & set(zip(part, part[1:]))) / len(pairs))
    return best if best >= MIN_SHARE else 0


def licences(text):
    """Labels of licences that are named or stand there, those that stand there as a whole, and the score."""
    words = split(text)
    named = {label for _, label in notices(text)[1]}
    parts = {(label, stands(words, passage)) for label, passage in PASSAGES}
    whole = {(label, stands(words, licence)) for label, licence in WHOLE_TEXTS.items()}
    labels = named | {label for label, share in parts | whole if share}
    score = 1 if named else max(share for _, share in parts | whole)
    return sorted(labels), sorted(label for label, share in whole if share), round(score, 9)


def notices(text):
    words = split(text)
    found = []
    for phrase, label in PHRASES.items():
        key = phrase.split()
        found += [(i, label) for i in places(words, key)]
    return len(words), sorted(found)


def test_notices_and_texts(spark):
    mit, gpl = PASSAGES[0][1].replace("[[", "").replace("]]", ""), PASSAGES[4][1]
    rows = [
        (1, None),
        (2, ""),
        (3, f"x y {mit.upper()} z"),
        (4, gpl.replace("redistribute it and or", "share it or")),
        (5, "the gnu general public license is mentioned"),
        (6, "CC-BY-NC, cc by nc; under the MIT License"),
        (7, "under the mit"),
        (8, "license"),
        (None, "w " * 60_000 + mit),
        (9, mit.replace("free of charge", "at a price")),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in find_licenses(docs).collect()}
    for doc, text in rows:
        n, found = notices(text)
        assert (got[doc].n_words, got[doc].phrase_places) == (n, [i for i, _ in found])
    assert {d: r.labels for d, r in got.items() if r.labels} == {3: ["mit"], 4: ["gpl"], 6: ["cc-by-nc", "mit"], None: ["mit"]}
    assert got[3].score == got[6].score == 1 and 0.7 <= got[4].score < 1 and got[5].score == 0
    assert find_licenses(docs.limit(0)).count() == 0


def test_varied_licence_texts(spark):
    """Licences with words left out, replaced or put in, cut short, or one after another."""
    rng, rows = random.Random(5), []
    for i in range(400):
        parts = []
        for _ in range(rng.choice([1, 1, 2, 3])):
            words = re.sub(r"\[\[|\]\]", "", rng.choice(list(WHOLE_TEXTS.values()))).split(" ")
            changes, cut = rng.choice([0, 0.02, 0.1, 0.2]), rng.choice([1, 1, 1, 0.8, 0.5])
            for word in words[: int(len(words) * cut)]:
                kind = rng.random()
                parts += [word] if kind >= changes else rng.choice([[], ["Example"], [word, "(the", "Example)"]])
            parts += ["filler"] * rng.randrange(30)
        rows.append((i, " ".join(parts)))
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = {i: licences(text) for i, text in rows}
    assert {i: (r.labels, r.whole_texts, round(r.score, 9)) for i, r in got.items()} == expected
    n_whole = sum(bool(whole) for _, whole, _ in expected.values())
    assert 100 < n_whole < 390


def test_report_over_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc, text in docs:
        n, found = notices(text)
        at = [i for i, _ in found]
        labels, whole, score = licences(text)
        base = ",".join(sorted({x for _, x in found}))
        expected.append((doc, n, len(found), min(at, default=None), max(at, default=None), base, ",".join(labels), score, ",".join(whole)))
    got = [(*r[:7], round(r.score, 9), r.whole_texts) for r in license_report(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(r[2] for r in got)
