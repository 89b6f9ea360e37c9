"""Removal of passages that stand earlier in the corpus, down to the word.

Two kinds of runs of words count as a passage:

* ``LONG_WORDS`` consecutive words, wherever they start and end.  Every longer copy consists of such runs,
  so it goes from its first word to its last.
* The shortest runs of whole sentences around each sentence, one that starts with it and one that ends with
  it, of at least ``MIN_SENTENCES`` sentences and ``MIN_WORDS`` words.  They find shorter copies.

All runs are hashed and joined across the corpus.  The first place of a run, by doc_id and then by
position, keeps its words; every word that any later copy of a run covers is removed.

There is a long run for almost every word, so most are ruled out beforehand.  Of the runs of
``MARK_WORDS`` words within a long run, the one with the smallest hash is its mark.  Copies of a long run
have the same mark, and few words start one.  A first pass counts the marks:

* Long runs whose mark stands in one place only have no copy and are not compared.
* If a mark has the same words around it everywhere, as within a long copy, all long runs with this mark are
  compared as one run.
* Otherwise, as at the ends of a copy, each of them is compared.

Which case a mark belongs to is kept in a filter of bounded size.  A crowded filter costs time, but no passage
is missed.

A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or with its line.  Words are compared
without regard to A-Z or a-z, and white space doesn't matter.  Hashes have 64 bits.  A run in very
many documents is aggregated before it is shuffled, and joined with adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.columns import keeps_columns
from parcelflow.llm.words import BASE, INVERSE, SPACED_FOLDED, Words, covered, map_texts, mix, per_text, powers, repeats
from parcelflow.workspace import materialize

MIN_SENTENCES = 2
MIN_WORDS = 20
LONG_WORDS = 50
MARK_WORDS = 20
#: Places in a long run where its mark can start.
REACH = LONG_WORDS - MARK_WORDS + 1
#: The filter has a part of 2 ** PART_BITS bits for every PART_MARKS marks, and at most MAX_PARTS parts (64 MB).
PART_BITS = 20
PART_MARKS = 1 << 16
MAX_PARTS = 512
_LAST = 2**63 - 1


def _sliding(x: np.ndarray, k: int, pick: Callable) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each ``k`` neighbours."""
    width = 1
    while width < k:
        step = min(width, k - width)
        x = pick(x[:-step], x[step:])
        width += step
    return x


def _bits(marks: np.ndarray) -> np.ndarray:
    """The three bits of each mark in its part of the filter."""
    return (mix(marks)[:, None] >> np.array([0, 20, 40], np.uint64) & np.uint64((1 << PART_BITS) - 1)).astype(np.int64)


def _listed(marks: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Which marks are in the filter; a few others seem to be."""
    part = np.mod(marks.view(np.int64), len(parts))[:, None]
    bits = _bits(marks)
    return (parts[part, bits >> 3] >> (bits & 7) & 1).all(axis=1)


class Marked(Words):
    """The words of a list of texts, with hashes of runs of them, and the marks of the long runs."""

    def __init__(self, texts: list[bytes | None]):
        super().__init__(texts, SPACED_FOLDED)
        n = len(self.hashes)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * powers(BASE, n), out=self._sums[1:])
        #: Whether a long run of one text starts at each word; first word and hash of each mark.
        self.whole = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(n) >= LONG_WORDS
        self.marks_at, self.marks = np.empty(0, np.int64), np.empty(0, np.uint64)
        if self.whole.any():
            at = np.arange(n - MARK_WORDS + 1)
            hashes = self.run_hashes(at, at + MARK_WORDS)
            least = np.where(self.whole[: n - LONG_WORDS + 1], _sliding(hashes, REACH, np.minimum), np.uint64(0))
            edge = np.zeros(REACH - 1, np.uint64)
            self.marks_at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), REACH, np.maximum) == hashes)
            self.marks = hashes[self.marks_at]

    def run_hashes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hash of the words from each ``a`` to before each ``b``."""
        return mix((self._sums[b] - self._sums[a]) * powers(INVERSE, len(self._sums))[a])

    def around_marks(self) -> tuple[np.ndarray, np.ndarray]:
        """First word of all long runs with each mark, and the word after their last."""
        owner = self.owner()[self.marks_at]
        first = np.maximum(self.marks_at - REACH + 1, self.first[owner])
        return first, np.minimum(self.marks_at + LONG_WORDS, self.first[owner + 1])

    def long_runs(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word of each run that stands for long runs with a possible copy, and the word after its last."""
        first, end = self.around_marks()
        shared, varied = _listed(self.marks, parts), _listed(~self.marks, parts)
        each = np.flatnonzero(covered(len(self.whole), first[varied], (self.marks_at - first + 1)[varied]) & self.whole)
        joint = shared & ~varied
        return np.concatenate([first[joint], each]), np.concatenate([end[joint], each + LONG_WORDS])


class Spans:
    """The sentences of a list of texts, and the runs that are compared."""

    def __init__(self, texts: list[bytes | None], parts: np.ndarray):
        self.words = words = Marked(texts)
        n, buf = len(words.hashes), words.buf
        line = np.concatenate([[0], np.cumsum(buf == 10)])[words.starts]
        last = np.isin(buf[words.ends - 1], list(b".!?")) | np.append(np.diff(line) > 0, True)[:n]
        #: First word of each sentence, and the word after its last.
        self.ends = np.flatnonzero(last) + 1
        self.starts = np.concatenate([[0], self.ends[:-1]])[: len(self.ends)]
        #: Text i has the sentences first[i] .. first[i + 1].
        self.first = np.searchsorted(self.starts, words.first)
        owner = np.repeat(np.arange(len(texts)), np.diff(self.first))
        i = np.arange(len(self.ends))
        onward = np.maximum(i + MIN_SENTENCES - 1, np.searchsorted(self.ends, self.starts + MIN_WORDS))
        back = np.minimum(i - MIN_SENTENCES + 1, np.searchsorted(self.starts, self.ends - MIN_WORDS, "right") - 1)
        a, b = np.concatenate([i, back]), np.concatenate([onward, i])
        inside = (a >= self.first[owner[np.concatenate([i, i])]]) & (b < self.first[owner[np.concatenate([i, i])] + 1])
        long_a, long_b = words.long_runs(parts)
        a, b = np.concatenate([self.starts[a[inside]], long_a]), np.concatenate([self.ends[b[inside]], long_b])
        runs = np.unique(a * (n + 1) + b)
        #: First word of each run and the word after its last, by text and place; its text and its hash.
        self.a, self.b = runs // (n + 1), runs % (n + 1)
        self.owner = words.owner()[self.a]
        self.hashes = words.run_hashes(self.a, self.b).view(np.int64)
        _, self.again = repeats(self.owner, self.hashes.view(np.uint64))

    def of(self, i: int) -> slice:
        return slice(*np.searchsorted(self.owner, [i, i + 1]))


def _shared_marks(docs: DataFrame) -> Broadcast:
    """The filter: packed bits of each part.  It holds marks of several places, and the complements of those with
    different words around them."""

    def compute(texts: list[bytes | None]) -> dict:
        words = Marked(texts)
        around = words.run_hashes(*words.around_marks()).view(np.int64)
        first = np.searchsorted(words.marks_at, words.first)
        own = [slice(a, b) for a, b in zip(first[:-1], first[1:], strict=True)]
        return {"marks": [words.marks.view(np.int64)[s] for s in own], "around": [around[s] for s in own]}

    found = map_texts(docs, compute, "marks array<long>, around array<long>", keep=())
    pairs = found.select(F.explode(F.arrays_zip("marks", "around")).alias("m")).select(F.col("m.marks").alias("mark"), "m.around")
    counted = pairs.groupBy("mark").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("varied"))
    entries = F.when(F.col("varied"), F.array("mark", F.bitwise_not("mark"))).otherwise(F.array("mark"))
    shared = materialize(counted.where("n > 1").select(F.explode(entries).alias("mark")), "shared-marks")
    n_parts = min(-(-shared.count() // PART_MARKS) or 1, MAX_PARTS)

    def fill(rows: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PART_BITS, bool)
        bits[_bits(np.asarray(rows["mark"]))] = True
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pa.table({"part": rows["part"][:1], "bits": pa.array([packed], pa.binary())})

    parted = shared.withColumn("part", F.pmod("mark", F.lit(n_parts)).cast("int")).groupBy("part")
    parts = np.zeros((n_parts, 1 << PART_BITS - 3), np.uint8)
    for row in parted.applyInArrow(fill, "part int, bits binary").collect():
        parts[row.part] = np.frombuffer(row.bits, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(parts)


def _spans(docs: DataFrame, parts: Broadcast) -> DataFrame:
    """doc, its distinct runs, and whether any of them recurs within it."""

    def compute(texts: list[bytes | None]) -> dict:
        spans = Spans(texts, parts.value)
        own = [spans.of(i) for i in range(len(texts))]
        runs = [spans.hashes[s][~spans.again[s]] for s in own]
        return {"runs": runs, "again": [bool(spans.again[s].any()) for s in own]}

    source = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), "text")
    return materialize(map_texts(source, compute, "runs array<long>, again boolean", keep=("doc",)), "passage-runs")


def _repeated(docs: DataFrame, parts: Broadcast) -> DataFrame:
    """_doc, _runs, _first_docs for each document with words to remove: the runs that earlier documents
    hold, and those documents."""
    spans = _spans(docs, parts)
    runs = spans.select("doc", F.explode("runs").alias("run"))
    shared = runs.groupBy("run").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
    copies = runs.join(shared.where("first_doc != last_doc"), "run").where("doc != first_doc")
    alone = spans.where("again").select(F.lit(None).cast("long").alias("run"), "doc", F.lit(None).cast("long").alias("first_doc"))
    found = copies.select("run", "doc", "first_doc").union(alone).groupBy(F.col("doc").alias("_doc"))
    listed = found.agg(F.collect_list("run").alias("_runs"), F.sort_array(F.collect_set("first_doc")).alias("_first_docs"))
    return listed.hint("shuffle_hash")  # grows with the corpus, so it is never broadcast


def _cut(docs: DataFrame, parts: Broadcast, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs``, _kept (text), _n_sentences, and _n_removed: the sentences that lose words."""

    def compute(texts: list[bytes | None], repeated: list[list[int] | None]) -> dict:
        spans = Spans(texts, parts.value)
        words, kept = spans.words, []
        gone = spans.again.copy()
        for i, runs in enumerate(repeated):
            if runs:
                gone[spans.of(i)] |= np.isin(spans.hashes[spans.of(i)], np.array(runs, np.int64))
        cut = covered(len(words.hashes), spans.a[gone], spans.b[gone] - spans.a[gone])
        for i, (text, runs) in enumerate(zip(texts, repeated, strict=True)):
            own = slice(words.first[i], words.first[i + 1])
            if runs is not None and cut[own].any():
                # A word reaches to the start of the next one.
                edges = np.append(words.starts[own], words.place[i + 1] - 1)
                edges[0] = words.place[i]
                turns = edges[np.flatnonzero(np.diff(cut[own], prepend=True, append=True))]
                text = b"".join([words.buf[a:b].tobytes() for a, b in zip(turns[::2], turns[1::2], strict=True)])
            kept.append(text)
        before = np.concatenate([[0], np.cumsum(cut)])
        shortened = before[spans.ends] > before[spans.starts]
        return {"_kept": kept, "_n_sentences": np.diff(spans.first), "_n_removed": per_text(shortened, spans.first)}

    return map_texts(docs, compute, "_kept string, _n_sentences long, _n_removed long", keep=keep, given=("_runs",))


@keeps_columns
def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that stand earlier in the corpus, with all columns.

    A null or empty text stays as it is.  Rows with the same doc_id are one document to each other; rows
    without a doc_id are one last document.
    """
    parts = _shared_marks(docs)
    rows = docs.withColumn("_doc", F.coalesce("doc_id", F.lit(_LAST))).join(_repeated(docs, parts), "_doc", "left")
    cut = _cut(rows, parts, [c for c in docs.columns if c != "text"])
    return cut.withColumnRenamed("_kept", "text").select(docs.columns)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents that lose words: doc_id, first_doc_ids, remaining text, n_sentences and n_removed.

    n_removed counts the sentences that are removed wholly or in part.
    first_doc_ids lists the earlier documents that keep the passages; it is empty where a document only
    repeats itself.
    """
    parts = _shared_marks(docs)
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_LAST)).alias("_doc")).join(_repeated(docs, parts), "_doc")
    cut = _cut(rows, parts, ["doc_id", "_first_docs"])
    return cut.toDF("doc_id", "first_doc_ids", "text", "n_sentences", "n_removed").where("n_removed > 0")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of earlier documents, without these passages."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
