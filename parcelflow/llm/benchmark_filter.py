"""Removal of benchmark passages from training text.

A model that has read its test questions scores too well on them.  Every run of
``window`` consecutive words of a benchmark item is a window (a shorter item is one
window as a whole).  The hashes of all windows are sent to every task, which looks up
each window of each training text, compares the words behind a hit one by one, and
marks the words that lie in a matching window.

Words are runs of ASCII letters, ASCII digits and characters beyond ASCII, with A-Z
folded to a-z.

A benchmark is usually small.  One of more than ``BLOCK_BYTES`` is handled in blocks of
that size, each in a pass of its own over the texts, so that what is broadcast stays
bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.columns import keeps_columns
from parcelflow.llm.words import ALNUM_FOLDED, Words, covered, filter_texts, map_texts, per_text
from parcelflow.workspace import materialize

#: Benchmark text per broadcast; its tables take about ten times as much memory.
BLOCK_BYTES = 8 << 20


class PassageIndex:
    """All windows of a block of benchmark items, by hash."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.names = [name for name, _ in items]
        self.words = words = Words([text for _, text in items], ALNUM_FOLDED)
        at, hashes = words.windows(window)
        sizes = np.diff(words.first)
        short = np.flatnonzero((sizes > 0) & (sizes < window))
        at = np.concatenate([at, words.first[short]])
        hashes = np.concatenate([hashes, np.array([words.window_hash(i) for i in short], np.uint64)])
        lengths = np.full(len(at), window)
        lengths[len(at) - len(short) :] = sizes[short]
        order = np.lexsort((hashes, lengths))
        #: Of each length: sorted distinct hashes, their places among the windows, one more at the end.
        self.tables = {}
        self.owner = words.owner()[at[order]] if len(at) else at
        self.at = at[order]
        for k in np.unique(lengths):
            own = np.flatnonzero(lengths[order] == k)
            distinct, first = np.unique(hashes[order][own], return_index=True)
            self.tables[int(k)] = distinct, np.append(own[0] + first, own[-1] + 1)

    def hits(self, words: Words) -> tuple[np.ndarray, list[set[int]]]:
        """Which words lie in a window of the benchmark, and the items found in each text."""
        hit = np.zeros(len(words.hashes), bool)
        found: list[set[int]] = [set() for _ in words.texts]
        owner = words.owner()
        for k, (distinct, bounds) in self.tables.items():
            at, hashes = words.windows(k)
            near = np.minimum(np.searchsorted(distinct, hashes), len(distinct) - 1)
            same = np.flatnonzero(distinct[near] == hashes)
            same = same[[self._equal(words, at[i], self.at[bounds[near[i]]], k) for i in same]] if len(same) else same
            hit |= covered(len(hit), at[same], k)
            for text, window in {*zip(owner[at[same]].tolist(), near[same].tolist(), strict=True)}:
                found[text].update(self.owner[bounds[window] : bounds[window + 1]].tolist())
        return hit, found

    def _equal(self, words: Words, i: int, j: int, k: int) -> bool:
        return all(words.word(i + n).lower() == self.words.word(j + n).lower() for n in range(k))


def _indexes(benchmark: DataFrame, window: int) -> Iterator[tuple[Broadcast, bool]]:
    """A broadcast index for each block of the benchmark, and whether it is the last."""
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("name", "text"), F.lit(n))
    for i in range(n):
        part = [tuple(r) for r in items.where(block == i).collect()]
        yield benchmark.sparkSession.sparkContext.broadcast(PassageIndex(part, window)), i == n - 1



def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): how much of it is benchmark text.

    Returns doc_id, n_words, n_hit (words inside benchmark windows), items (the ids of the
    items found, as sorted distinct strings) and hit_runs (start and stop of each run of such
    words).  A null or empty text has no words.  Benchmark items without words match nothing;
    an item with a null id marks words but is not listed; repeated items count once.
    """
    out = docs.select("doc_id", "text")
    for i, (index, last) in enumerate(_indexes(benchmark, window)):
        keep = [c for c in out.columns if c != "text"] + ([] if last else ["text"])
        schema = f"n_words_{i} long, runs_{i} array<struct<start: long, stop: long>>, items_{i} array<string>"
        out = map_texts(out, _overlap_of(index, i), schema, keep=keep)
        out = out if last else materialize(out, "benchmark-pass")
    runs = F.array_sort(F.concat(*[f"runs_{n}" for n in range(i + 1)]))
    items = F.array_sort(F.array_distinct(F.concat(*[f"items_{n}" for n in range(i + 1)])))
    n_words = F.col("n_words_0").alias("n_words")
    return out.select("doc_id", n_words, _length(runs).alias("n_hit"), items.alias("items"), runs.alias("hit_runs"))


def _length(runs: Column) -> Column:
    """Places covered by sorted runs, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))

    def add(acc: Column, run: Column) -> Column:
        upto = F.greatest(acc["upto"], run["stop"])
        return F.struct((acc["n"] + upto - F.greatest(acc["upto"], run["start"])).alias("n"), upto.alias("upto"))

    return F.aggregate(runs, start, add, lambda acc: acc["n"])


def _overlap_of(index: Broadcast, i: int) -> Callable[[list[bytes | None]], dict]:
    def compute(texts: list[bytes | None]) -> dict:
        words = Words(texts, ALNUM_FOLDED)
        hit, found = index.value.hits(words)
        runs = []
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]]))) if hit[a:b].any() else ()
            runs.append([{"start": s, "stop": e} for s, e in zip(edges[::2], edges[1::2], strict=True)])
        names = index.value.names
        items = [sorted({names[j] for j in own} - {None}) for own in found]
        return {f"n_words_{i}": np.diff(words.first), f"runs_{i}": runs, f"items_{i}": items}

    return compute


@keeps_columns
def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Rows of ``docs`` whose text holds no benchmark window, with all their columns."""
    for index, last in _indexes(benchmark, window):

        def clean(texts: list[bytes | None], index: Broadcast = index) -> np.ndarray:
            words = Words(texts, ALNUM_FOLDED)
            return per_text(index.value.hits(words)[0], words.first) == 0

        docs = filter_texts(docs, clean)
        docs = docs if last else materialize(docs, "benchmark-pass")
    return docs


def benchmark_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in each document, with a digest of the item ids found."""
    found = benchmark_overlap(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
