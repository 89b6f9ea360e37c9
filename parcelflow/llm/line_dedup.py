"""Removal of lines that several documents share, kept reversible.

Menus, notices and other boilerplate repeat line by line.  A line's key is the line without
white space at its ends and with A-Z folded to a-z; keys of fewer than ``MIN_CHARS`` characters
are left alone.  A line found in several documents stays only in the one with the smallest
doc_id.

``LineIndex`` remembers which documents hold each line, so that batches can be added and
documents withdrawn later:

* an exact table of references (line, doc), from which counts follow;
* a cuckoo filter for each shard of the lines, which tells at once that most lines of a new
  batch are new, so that only the others are looked up in the exact table.  Withdrawing the last
  document of a line removes it from its filter.

A corpus without an index is taken as two batches.  The documents with smaller ids are compared with each
other and indexed; then the others are compared with each other and, through the index, with them.

Lines are known by a 64-bit hash.  A line in very many documents is aggregated before it is
shuffled, and joined with adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.columns import keeps_columns
from parcelflow.llm.cuckoo import CuckooFilter
from parcelflow.llm.words import RAW, SPACED, Words, hash_ranges, map_texts
from parcelflow.workspace import materialize

MIN_CHARS = 10
#: Lines for each shard's filter, of about 2.5 bytes a line.
SHARD_LINES = 1 << 19
_LAST = 2**63 - 1
_FOLDED = RAW.copy()
_FOLDED[65:91] = _FOLDED[97:123]


class Lines:
    """Lines of a list of texts: their bytes, the text that owns them, and the keys of long ones."""

    def __init__(self, texts: list[bytes | None]):
        words = Words(texts, SPACED)
        self.buf, self.ends = words.buf, np.flatnonzero(words.buf == 10)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])[: len(self.ends)]
        self.first = np.searchsorted(self.starts, words.place)
        a, b = np.searchsorted(words.starts, self.starts), np.searchsorted(words.starts, self.ends)
        full = np.flatnonzero(b > a)
        starts, ends = words.starts[a[full]], words.ends[b[full] - 1]
        chars = np.concatenate([[0], np.cumsum((self.buf & 0xC0) != 0x80)])
        long = chars[ends] - chars[starts] >= MIN_CHARS
        #: Places and keys of the lines that are long enough.
        self.keyed = full[long]
        self.keys = hash_ranges(self.buf, starts[long], ends[long], _FOLDED).view(np.int64)

    def keys_of(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.searchsorted(self.keyed, self.first[i : i + 2])
        return self.keyed[a:b], self.keys[a:b]


def _doc() -> Column:
    """doc_id, with rows that have none taken for one last document."""
    return F.coalesce("doc_id", F.lit(_LAST))


def references(docs: DataFrame) -> DataFrame:
    """(line, doc) for each keyed line of each document."""

    def compute(texts: list[bytes | None]) -> dict:
        lines = Lines(texts)
        return {"lines": [np.unique(lines.keys_of(i)[1]) for i in range(len(texts))]}

    found = map_texts(docs.select(_doc().alias("doc"), "text"), compute, "lines array<long>", keep=("doc",))
    return found.select(F.explode("lines").alias("line"), "doc")


def _later(refs: DataFrame, among: DataFrame) -> DataFrame:
    """The references of ``refs`` to lines that an earlier document of ``among`` holds."""
    held = among.groupBy("line").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
    return refs.join(held.where("first_doc < last_doc"), "line").where("doc > first_doc").select("line", "doc")


@dataclass
class LineIndex:
    """Which documents hold which lines.  ``add`` and ``remove`` return a new index."""

    references: DataFrame
    filters: DataFrame
    n_shards: int

    @classmethod
    def of(cls, refs: DataFrame) -> LineIndex:
        """Index of a table of references."""
        lines = refs.select("line").distinct()
        n_shards = -(-lines.count() // SHARD_LINES) or 1
        filters = _by_shard(lines, n_shards).applyInArrow(
            lambda t: _filter_rows(t["shard"][0].as_py(), _built(_keys(t))), "shard int, slots binary"
        )
        return cls(refs, materialize(filters, "line-filters"), n_shards)

    def probably_known(self, lines: DataFrame) -> DataFrame:
        """Rows of ``lines`` (line: distinct) that the filters don't rule out."""
        cogrouped = _by_shard(lines, self.n_shards).cogroup(self.filters.groupBy("shard"))

        def screen(rows: pa.Table, stored: pa.Table) -> pa.Table:
            if not (len(rows) and len(stored)):
                return pa.table({"line": pa.array([], pa.int64())})
            keys = _keys(rows)
            return pa.table({"line": keys[CuckooFilter(slots=stored["slots"][0].as_py()).contains(keys)]})

        return cogrouped.applyInArrow(screen, "line long")

    def add(self, docs: DataFrame) -> LineIndex:
        """With the lines of ``docs``; a document that is in the index already gains only new lines."""
        fresh = materialize(references(docs).distinct(), "line-references")
        known = self.probably_known(fresh.select("line").distinct())
        held = self.references.join(known, "line", "left_semi")
        fresh = materialize(fresh.join(held, ["line", "doc"], "left_anti"), "line-references")
        new = fresh.select("line").distinct().join(held.select("line").distinct(), "line", "left_anti")
        refs = self.references.union(fresh)
        return self._changed(refs, new, CuckooFilter.insert)

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """Without the documents of ``doc_ids`` (doc_id)."""
        gone = doc_ids.select(_doc().alias("doc")).distinct()
        refs = materialize(self.references.join(gone, "doc", "left_anti").select("line", "doc"), "line-references")
        lost = self.references.join(gone, "doc", "left_semi").select("line").distinct().join(refs, "line", "left_anti")
        return self._changed(refs, lost, CuckooFilter.remove)

    def _changed(self, refs: DataFrame, lines: DataFrame, change: Callable) -> LineIndex:
        """The index of ``refs``, its filters changed by ``lines``, or built anew if one overflows."""

        def update(rows: pa.Table, stored: pa.Table) -> pa.Table:
            shard = (rows if len(rows) else stored)["shard"][0].as_py()
            kept = CuckooFilter(slots=stored["slots"][0].as_py()) if len(stored) else CuckooFilter(SHARD_LINES)
            fine = change(kept, _keys(rows)) is not False
            return _filter_rows(shard, kept if fine else None)

        changes = _by_shard(lines, self.n_shards).cogroup(self.filters.groupBy("shard"))
        filters = materialize(changes.applyInArrow(update, "shard int, slots binary"), "line-filters")
        if filters.where("slots is null").limit(1).count():
            return LineIndex.of(refs)
        return LineIndex(refs, filters, self.n_shards)

    def repeats(self, refs: DataFrame) -> DataFrame:
        """The references of ``refs`` to lines that an earlier document of the index or of ``refs`` holds."""
        known = self.probably_known(refs.select("line").distinct())
        return _later(refs, self.references.join(known, "line", "left_semi").union(refs.select("line", "doc")))


def _repeats(refs: DataFrame) -> DataFrame:
    """The references of ``refs`` to lines that an earlier document holds."""
    middle = F.lit(refs.agg(F.percentile_approx("doc", 0.5)).first()[0])
    early, late = refs.where(F.col("doc") <= middle), refs.where(F.col("doc") > middle)
    return _later(early, early).union(LineIndex.of(early).repeats(late))


def _by_shard(lines: DataFrame, n: int) -> GroupedData:
    return lines.select("line", F.pmod("line", F.lit(n)).cast("int").alias("shard")).groupBy("shard")


def _keys(rows: pa.Table) -> np.ndarray:
    return np.asarray(rows["line"]) if len(rows) else np.empty(0, np.int64)


def _built(keys: np.ndarray) -> CuckooFilter:
    """A filter of the keys with room for as many as a shard may hold."""
    size = max(len(keys), 1)
    while not (made := CuckooFilter(size)).insert(keys):
        size *= 2
    return made


def _filter_rows(shard: int, kept: CuckooFilter | None) -> pa.Table:
    slots = pa.array([kept and kept.to_bytes()], pa.binary())
    return pa.table({"shard": pa.array([shard], pa.int32()), "slots": slots})


def _cleaned(docs: DataFrame, index: LineIndex | None, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, and _kept (text), _n_lines and _n_dropped of each row."""
    refs = materialize(references(docs).distinct(), "line-references")
    found = index.repeats(refs) if index else _repeats(refs)
    repeats = found.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("line").alias("_lines")).hint("shuffle_hash")

    def compute(texts: list[bytes | None], repeated: list[list[int] | None]) -> dict:
        lines = Lines(texts)
        kept, dropped = [], []
        for i, (text, gone) in enumerate(zip(texts, repeated, strict=True)):
            at, keys = lines.keys_of(i)
            at = at[np.isin(keys, np.array(gone or [], np.int64))]
            if len(at):
                stay = np.setdiff1d(np.arange(lines.first[i], lines.first[i + 1]), at)
                text = b"\n".join([lines.buf[lines.starts[j] : lines.ends[j]].tobytes() for j in stay])
            kept.append(text)
            dropped.append(len(at))
        return {"_kept": kept, "_n_lines": np.diff(lines.first), "_n_dropped": dropped}

    rows = docs.withColumn("_doc", _doc()).join(repeats, "_doc", "left")
    return map_texts(rows, compute, "_kept string, _n_lines long, _n_dropped long", keep=keep, given=("_lines",))


@keeps_columns
def drop_repeated_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """``docs`` without the lines that a document with a smaller doc_id holds.

    Returns the columns of ``docs``, with the remaining lines joined by newlines as text.  With an
    ``index``, its documents count too, whether or not ``docs`` have been added to it.  A null or empty text stays as it is.  Rows with the same doc_id are
    one document; rows without a doc_id are one last document.
    """
    cleaned = _cleaned(docs, index, [c for c in docs.columns if c != "text"])
    return cleaned.withColumnRenamed("_kept", "text").select(docs.columns)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many other documents' copies made superfluous, and a digest of the rest."""
    cleaned = _cleaned(spark.read.parquet(f"{folder}/documents.parquet"), None, ["doc_id"])
    digest = F.sha2(F.coalesce("_kept", F.lit("")).cast("binary"), 256)
    return cleaned.select(
        "doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"), digest.alias("kept_sha256")
    )
