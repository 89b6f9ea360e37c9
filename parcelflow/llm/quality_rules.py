"""Rules that reject junk text: hard limits on repetition and length, and learnt ones.

Each document becomes a row of statistics (words, symbols, repeated lines, repeated word
runs, capitals and so on).  Two fixed limits reject the plainly useless.  For the rest,
boosted trees learn from labelled documents which statistics mark poor text.  They are held
monotonic in the features where more is never better, so a document cannot gain from more
symbols, repetition or shouting.

Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.boosting import Trees, fit
from parcelflow.llm.columns import keeps_columns
from parcelflow.llm.words import RAW, SPACED, Words, covered, filter_texts, hash_ranges, map_texts, per_text, repeats
from parcelflow.workspace import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, with the direction in which a feature may move the score (0: free).
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols": -1,
    "repeated_lines": -1,
    "repeated_words": -1,
    "capitals": -1,
    "digits": 0,
    "marks": 0,
    "distinct_words": 0,
    "words_per_line": 0,
}


def _bytes_in(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _bytes_in(b"#*$%&|<>")
_CAPITALS = _bytes_in(bytes(range(65, 91)))
_DIGITS = _bytes_in(b"0123456789")
_MARKS = _bytes_in(bytes(b for b in range(33, 127) if not chr(b).isalnum()))
_CHAR_STARTS = ~_bytes_in(bytes(range(128, 192)))


def statistics(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """The counts of ``document_statistics`` and the ``features`` of the trees, by text."""
    words = Words(texts, SPACED)
    buf, place, owner = words.buf, words.place, words.owner()
    n_words = np.diff(words.first)
    count = lambda table: per_text(table[buf], place)
    white = SPACED == 0
    word_chars = count(_CHAR_STARTS & ~white)

    at, hashes = words.windows(REPEAT_WINDOW)
    shared, _ = repeats(owner[at], hashes)
    n_repeat = per_text(covered(len(owner), at[shared], REPEAT_WINDOW), words.first)

    ends = np.flatnonzero(buf == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    with_word = np.diff(np.searchsorted(words.starts, np.append(starts, len(buf)))) > 0
    starts, ends = starts[with_word], ends[with_word]
    lines_of = np.searchsorted(place, starts, "right") - 1
    _, later = repeats(lines_of, hash_ranges(buf, starts, ends, RAW))
    n_lines = np.bincount(lines_of, minlength=len(texts))
    n_dup = np.bincount(lines_of[later], minlength=len(texts))

    _, again = repeats(owner, words.hashes)
    n_symbols, per_word, chars = count(_SYMBOLS), np.maximum(n_words, 1), np.maximum(word_chars, 1)
    features = [
        np.log1p(n_words),
        word_chars / per_word,
        n_symbols / chars,
        n_dup / np.maximum(n_lines, 1),
        n_repeat / per_word,
        count(_CAPITALS) / chars,
        count(_DIGITS) / chars,
        count(_MARKS) / chars,
        1 - per_text(again, words.first) / per_word,
        n_words / np.maximum(n_lines, 1),
    ]
    counts = dict(zip(_COUNTS, (n_words, word_chars, n_symbols, n_dup, n_repeat), strict=True))
    return counts | {"features": np.stack(features, 1)}


def base_failed(found: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or too much of it repeated."""
    n = found["n_words"]
    return (n < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * n)


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, the five counts, base_failed and the features of each row of ``docs``."""

    def compute(texts: list[bytes | None]) -> dict:
        found = statistics(texts)
        return found | {"base_failed": base_failed(found), "features": list(found["features"])}

    schema = ", ".join(f"{c} long" for c in _COUNTS) + ", base_failed boolean, features array<double>"
    return map_texts(docs, compute, schema)


def labelled(labels: DataFrame, max_labelled: int) -> DataFrame:
    """doc_id and quality of about ``max_labelled`` documents at most, chosen by a hash of their id."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, max_labelled / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(share * (1 << 20)))


def learn_rules(measured: DataFrame, known: DataFrame) -> Trees:
    """Trees for the quality of ``known`` documents, from those that pass the fixed limits.

    A document that repeats teaches once.  Unless both labels occur, nothing can be learnt, and every document passes.
    """
    features = measured.where("not base_failed").select("doc_id", "features").join(F.broadcast(known), "doc_id")
    rows = sorted(features.groupBy("doc_id", "quality").agg(F.min("features").alias("features")).collect())
    if len({r.quality for r in rows}) < 2:
        rows = []
    x = np.array([r.features for r in rows], float).reshape(len(rows), len(FEATURES))
    y = np.array([r.quality for r in rows], float)
    return fit(x, y, {i: sign for i, sign in enumerate(FEATURES.values()) if sign})


def judge_documents(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """doc_id, counts, base_failed, score and kept for each row of ``docs`` (doc_id, text).

    A null or empty text has no words and fails.  Repeated rows are judged alike.
    """
    measured = materialize(document_statistics(docs), "text-statistics")
    trees = measured.sparkSession.sparkContext.broadcast(learn_rules(measured, labelled(labels, max_labelled)))

    @F.pandas_udf("double")
    def score(features):
        return _series(trees.value.scores(np.stack(features.to_numpy())) if len(features) else [])

    judged = measured.withColumn("score", score("features"))
    return judged.drop("features").withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0.5))


def _series(values):
    import pandas as pd

    return pd.Series(values, dtype="float64")


@keeps_columns
def drop_low_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Rows of ``docs`` that the rules keep, with all their columns."""
    known = labelled(labels, max_labelled)
    measured = document_statistics(docs.select("doc_id", "text").join(F.broadcast(known.select("doc_id")), "doc_id", "left_semi"))
    trees = docs.sparkSession.sparkContext.broadcast(learn_rules(measured, known))

    def wanted(texts: list[bytes | None]) -> np.ndarray:
        found = statistics(texts)
        return ~base_failed(found) & (trees.value.scores(found["features"]) >= 0.5)

    return filter_texts(docs, wanted)


def document_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the rules' verdict for each document."""
    return judge_documents(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    )
