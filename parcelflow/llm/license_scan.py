"""Search for licence texts and notices in documents.

``PHRASES`` are short notices that name a licence; every place where their words stand one after
another counts.  ``PASSAGES`` are characteristic sentences of licences, and ``WHOLE_TEXTS`` whole ones.
Copies of these vary in detail, so they are found by their rarest words:

1. A first pass counts in how many documents each licence word occurs.  Each template has mandatory key
   phrases.  As a matching text holds all their words, the rarest of them are the rarest words by which to
   find it.  They form the index, with their positions; a text without them cannot match.
2. In each document, an index word at place p that stands at place q in a template proposes that
   the template starts at p - q.  Only places that all index words of a key phrase propose are kept.
3. Such a place counts if every key phrase stands there, each up to a tenth of the template's length away from where it
   should, and at least ``MIN_SHARE`` of the template's word pairs stand in that part of the text.

Words are runs of ASCII letters, ASCII digits and characters beyond ASCII, with A-Z folded to a-z.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.license_texts import WHOLE_TEXTS
from parcelflow.llm.words import ALNUM_FOLDED, BASE, Words, map_texts, mix

#: Notices and the licences they name.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Licence and passage, with the mandatory key phrase in double brackets.
PASSAGES = [
    ("mit", "permission is hereby granted [[free of charge to any person]] obtaining a copy of this software"),
    ("isc", "[[permission to use copy modify]] and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in [[source and binary forms]] with or without modification are permitted"),
    ("apache-2", "licensed under [[the apache license]] version 2 0 the license you may not use this file except in compliance with the license"),
    ("gpl", "redistribute it and or modify it under the terms of the [[gnu general public license]] as published by the free software foundation"),
    ("lgpl", "under the terms of the [[gnu lesser general public license]] as published by the free software foundation"),
    ("mpl-2", "subject to the terms of the [[mozilla public license]] v 2 0"),
    ("unlicense", "this is free and unencumbered software [[released into the public domain]]"),
    ("cc-by", "licensed under a [[creative commons attribution]] 4 0 international license"),
    ("proprietary", "[[all rights reserved]]"),
]
RARE_WORDS = 2
MIN_SHARE = 0.7


def _hashes(phrase: str) -> np.ndarray:
    return Words([phrase.encode()], ALNUM_FOLDED).hashes


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash of each word and the next."""
    return mix(hashes[:-1] * np.uint64(BASE) + hashes[1:])


class Template:
    """A licence text: its words, and the place and words of each key phrase."""

    def __init__(self, label: str, text: str, whole: bool):
        self.label, self.whole = label, whole
        self.words = _hashes(text)
        self.pairs = np.unique(_pairs(self.words))
        self.slack = len(self.words) // 10
        self.keys = [(len(_hashes(text[: m.start()])), _hashes(m[1])) for m in re.finditer(r"\[\[(.*?)\]\]", text, re.DOTALL)]


TEMPLATES = [Template(label, text, False) for label, text in PASSAGES] + [Template(label, text, True) for label, text in WHOLE_TEXTS.items()]


class LicenseIndex:
    """The rarest words of each key phrase by ``frequency``, the number of documents with a word (by hash)."""

    def __init__(self, frequency: dict[int, int]):
        self.phrases = [(_hashes(phrase), label) for phrase, label in PHRASES.items()]
        self.rarest = [
            [sorted(set(key.tolist()), key=lambda w: (frequency.get(w, 0), w))[:RARE_WORDS] for _, key in t.keys] for t in TEMPLATES
        ]
        self.rare = np.unique(np.array([w for keys in self.rarest for key in keys for w in key], np.uint64))

    def matches(self, words: Words) -> list[tuple[np.ndarray, np.ndarray, Template]]:
        """(texts, shares, template) of each template's matches."""
        hashes = words.hashes
        slot = np.minimum(np.searchsorted(self.rare, hashes), len(self.rare) - 1)
        at = np.flatnonzero(self.rare[slot] == hashes)
        order = np.argsort(slot[at], kind="stable")
        ends = np.cumsum(np.bincount(slot[at], minlength=len(self.rare)))
        places = dict(zip(self.rare.tolist(), np.split(at[order], ends[:-1]), strict=True))
        pairs = _pairs(hashes)
        found = []
        for template, rarest in zip(TEMPLATES, self.rarest, strict=True):
            starts = [self._starts(words, places, *key, rare) for key, rare in zip(template.keys, rarest, strict=True)]
            start = starts[0]
            text = np.searchsorted(words.first, start + template.keys[0][0], "right") - 1
            low, high = words.first[text], words.first[text + 1]
            near = np.ones(len(start), bool)
            for (key_at, key), other in zip(template.keys[1:], starts[1:], strict=True):
                # The phrase must stand in the same text, and near its place.
                first = np.maximum(start - template.slack, low - key_at)
                last = np.minimum(start + template.slack, high - len(key) - key_at)
                near &= np.searchsorted(other, first, "left") < np.searchsorted(other, last, "right")
            start, text, low, high = start[near], text[near], low[near], high[near]
            begin = np.maximum(start - template.slack, low)
            end = np.minimum(start + len(template.words) + template.slack, high)
            share = np.array([np.isin(template.pairs, pairs[a : b - 1]).mean() for a, b in zip(begin, end, strict=True)])
            enough = share >= MIN_SHARE
            found.append((text[enough], share[enough], template))
        return found

    @staticmethod
    def _starts(words: Words, places: dict[int, np.ndarray], key_at: int, key: np.ndarray, rare: list[int]) -> np.ndarray:
        """Where a template would start by its key phrase ``key``, ascending."""
        phrase = None
        for word in rare:
            own = np.unique(np.concatenate([places[word] - q for q in np.flatnonzero(key == np.uint64(word))]))
            phrase = own if phrase is None else np.intersect1d(phrase, own, assume_unique=True)
        phrase = phrase[(phrase >= 0) & (phrase + len(key) <= len(words.hashes))]
        for i, word in enumerate(key):
            phrase = phrase[words.hashes[phrase + i] == word]
        text = np.searchsorted(words.first, phrase, "right") - 1
        return phrase[phrase + len(key) <= words.first[text + 1]] - key_at


def _word_frequency(docs: DataFrame) -> dict[int, int]:
    """The number of documents with each word of a key phrase, a few dozen words."""
    vocabulary = np.unique(np.concatenate([key for t in TEMPLATES for _, key in t.keys]))

    def compute(texts: list[bytes | None]) -> dict:
        words = Words(texts, ALNUM_FOLDED)
        slot = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        hit = vocabulary[slot] == words.hashes
        pairs = np.unique(words.owner()[hit] * len(vocabulary) + slot[hit])
        counts = np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        return {"counts": [counts] + [None] * (len(texts) - 1)}

    counted = map_texts(docs, compute, "counts array<long>", keep=()).where("counts is not null")
    sums = counted.select(F.posexplode("counts").alias("i", "n")).groupBy("i").agg(F.sum("n")).collect()
    return {int(vocabulary[i]): n for i, n in sums}


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, phrase_places (word numbers from 0, ascending), phrase_labels and labels (sorted
    distinct names; labels has those of templates too), whole_texts (licences that stand there as a whole) and score:
    1 with a notice, else the largest share of a template that stands in the text, else 0.  Null and empty texts
    have no words.
    """
    index = docs.sparkSession.sparkContext.broadcast(LicenseIndex(_word_frequency(docs)))

    def compute(texts: list[bytes | None]) -> dict:
        words, n = Words(texts, ALNUM_FOLDED), len(texts)
        places: list[list[int]] = [[] for _ in range(n)]
        base: list[set[str]] = [set() for _ in range(n)]
        more: list[set[str]] = [set() for _ in range(n)]
        whole: list[set[str]] = [set() for _ in range(n)]
        score = np.zeros(n)
        owner = words.owner()
        for phrase, label in index.value.phrases:
            at = np.flatnonzero(words.hashes[: max(0, len(owner) - len(phrase) + 1)] == phrase[0])
            for i, word in enumerate(phrase):
                at = at[(words.hashes[at + i] == word) & (owner[at + i] == owner[at])]
            for text, place in zip(owner[at].tolist(), (at - words.first[owner[at]]).tolist(), strict=True):
                places[text].append(place)
                base[text].add(label)
            score[owner[at]] = 1
        for at, share, template in index.value.matches(words) if len(owner) else ():
            np.maximum.at(score, at, share)
            for text in at.tolist():
                more[text].add(template.label)
                if template.whole:
                    whole[text].add(template.label)
        return {
            "n_words": np.diff(words.first),
            "phrase_places": [sorted(p) for p in places],
            "phrase_labels": [sorted(b) for b in base],
            "labels": [sorted(b | m) for b, m in zip(base, more, strict=True)],
            "whole_texts": [sorted(w) for w in whole],
            "score": score,
        }

    labels = "phrase_labels array<string>, labels array<string>, whole_texts array<string>"
    return map_texts(docs, compute, f"n_words long, phrase_places array<long>, {labels}, score double")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of each document: how many, the first and last place, and the licences named."""
    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min("phrase_places").alias("first_word"),
        F.array_max("phrase_places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        F.array_join("whole_texts", ",").alias("whole_texts"),
    )
