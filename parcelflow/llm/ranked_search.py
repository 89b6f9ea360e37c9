"""Ranked search of a corpus: the documents that fit each of many queries best.

A document scores for each query term it holds, more for rare terms and for frequent ones, and less the longer
it is.  Its length counts only through a small whole number, its normaliser.

1. A pass over the texts counts the query terms in each document.  Corpus-wide counts give the terms' weights.
2. Tasks index the counted documents in segments of bounded size.  Documents with the same normaliser form a
   stratum.  A term's postings lie stratum by stratum, the most frequent first, and the impact of a frequency
   is worked out once for all documents of the stratum that have it.
3. The first postings of a stratum bound the scores in it.  Each query visits the strata with the highest
   bounds, and then only those whose bound reaches the score that it needs.
4. The best of all segments are ranked together.

Queries are sent to the tasks in blocks of ``BLOCK_BYTES``, each with passes of its own, so any number will do.
Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z folded to a-z, known by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from parcelflow.llm.words import ALNUM_FOLDED, Words, map_texts
from parcelflow.workspace import materialize, ship_package

BLOCK_BYTES = 8 << 20
#: Postings indexed at once, some 100 MB with all tables.
SEGMENT_POSTINGS = 1 << 20


class Queries:
    """Distinct terms of a block of queries: sorted hashes, and the places there of each query's terms."""

    def __init__(self, texts: list[bytes | None]):
        words = Words(texts, ALNUM_FOLDED)
        self.vocabulary, at = np.unique(words.hashes, return_inverse=True)
        self.terms = [np.unique(at[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]

    def count(self, texts: list[bytes | None]) -> dict[str, object]:
        """Words of each text, and the query terms in it with their frequencies."""
        words, n = Words(texts, ALNUM_FOLDED), max(len(self.vocabulary), 1)
        near = np.searchsorted(self.vocabulary, words.hashes)
        near[near == len(self.vocabulary)] = 0
        hit = np.flatnonzero(self.vocabulary[near] == words.hashes) if len(self.vocabulary) else np.empty(0, np.int64)
        found, tf = np.unique(words.owner()[hit] * n + near[hit], return_counts=True)
        cuts = np.searchsorted(found, np.arange(1, len(texts)) * n)
        terms = (found % n).astype(np.int32)
        return {"n": np.diff(words.first), "terms": np.split(terms, cuts), "tfs": np.split(tf.astype(np.int32), cuts)}


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each start up to its end, one span after another."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Segment:
    """Index of some documents.

    Documents are numbered by normaliser, those of a stratum in the order given.  ``owner`` (document) and
    ``gain`` (score) have an entry for each posting.  A run holds a term's postings in one stratum.
    """

    def __init__(self, norm: np.ndarray, document: np.ndarray, term: np.ndarray, tf: np.ndarray, weight: np.ndarray):
        self.order = np.argsort(norm, kind="stable")
        number = np.empty(len(norm), np.int64)
        number[self.order] = np.arange(len(norm))
        norms, self.first = np.unique(norm[self.order], return_index=True)
        self.sizes = np.diff(np.append(self.first, len(norm)))
        stratum = np.searchsorted(norms, norm)[document]
        order = np.lexsort((-tf, stratum, term))
        term, stratum, tf, self.owner = term[order], stratum[order], tf[order], number[document[order]]
        new = np.ones(len(term), bool)  # where a frequency begins within a run
        new[1:] = (np.diff(term) != 0) | (np.diff(stratum) != 0) | (np.diff(tf) != 0)
        once = np.flatnonzero(new)
        impact = 1_000_000_000 * tf[once] // (1000 * tf[once] + 8 * norms[stratum[once]])
        self.gain = (weight[term[once]] * impact)[np.cumsum(new) - 1]
        run = np.ones(len(term) + 1, bool)
        run[1:-1] = (np.diff(term) != 0) | (np.diff(stratum) != 0)
        self.starts = np.flatnonzero(run) if len(term) else np.zeros(1, np.int64)
        self.stratum = stratum[self.starts[:-1]]
        self.runs = np.searchsorted(term[self.starts[:-1]], np.arange(len(weight) + 1))

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (as given) and scores of the ``k`` best, ties by their order, with a score of ``least`` or more."""
        runs = _spans(self.runs[terms], self.runs[terms + 1])
        bound = np.bincount(self.stratum[runs], self.gain[self.starts[runs]], len(self.sizes))
        by_bound = np.argsort(-bound, kind="stable")
        enough = np.searchsorted(np.cumsum(self.sizes[by_bound]), 4 * k) + 1
        scores = np.zeros(len(self.order))
        visit = np.zeros(len(bound), bool)
        visit[by_bound[:enough]] = True
        visit &= bound >= least
        self._visit(runs[visit[self.stratum[runs]]], scores)
        if len(scores) > k:
            least = max(least, np.partition(scores, -k)[-k])
        self._visit(runs[((bound >= least) & ~visit)[self.stratum[runs]]], scores)
        if len(scores) > k:
            least = max(least, np.partition(scores, -k)[-k])
        found = np.flatnonzero(scores >= least)
        found = found[np.lexsort((self.order[found], -scores[found]))][:k]
        return self.order[found], scores[found].astype(np.int64)

    def _visit(self, runs: np.ndarray, scores: np.ndarray) -> None:
        at = _spans(self.starts[runs], self.starts[runs + 1])
        scores += np.bincount(self.owner[at], self.gain[at], len(scores))  # whole numbers far below 2**53


def _segments(batches: Iterator[pa.RecordBatch], n_postings: int) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with at most ``n_postings`` postings, or a single document."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            used = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, used + n_postings, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _ranked(docs: DataFrame, names: list, texts: list[bytes | None], name: StructField, k: int) -> DataFrame:
    """The ``k`` best documents of each query of a block."""
    spark = docs.sparkSession
    queries = spark.sparkContext.broadcast(Queries(texts))
    counted = map_texts(docs, lambda own: queries.value.count(own), "n long, terms array<int>, tfs array<int>")
    index = materialize(counted, "term-counts")
    n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(queries.value.vocabulary), np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    weights = spark.sparkContext.broadcast(weight)
    key, n_postings = docs.schema["doc_id"], SEGMENT_POSTINGS
    schema = StructType([StructField("_query", IntegerType()), name, StructField("doc_id", key.dataType), StructField("score", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        least = np.ones(len(names), np.int64)  # what a document needs to be among the best of this task
        for batch in _segments(batches, n_postings):
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            lengths, at = np.unique(batch.column("n").to_numpy(), return_inverse=True)
            norm = np.array([10 + 90 * int(n) * n_docs // n_terms for n in lengths], np.int64)[at]
            terms = batch.column("terms")
            document = np.repeat(np.arange(batch.num_rows), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
            flat = [c.flatten().to_numpy().astype(np.int64) for c in (terms, batch.column("tfs"))]
            segment = Segment(norm, document, *flat, weights.value)
            rows, scores, sizes = [], [], []
            for i, own in enumerate(queries.value.terms):
                found, score = segment.best(own, k, int(least[i]))
                if len(score) == k:
                    least[i] = max(least[i], score[-1])
                rows.append(found)
                scores.append(score)
                sizes.append(len(found))
            query = np.repeat(np.arange(len(names)), sizes)
            columns = [query, [names[i] for i in query], batch.column("doc_id").take(pa.array(np.concatenate(rows))), np.concatenate(scores)]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, target, strict=True)], schema=target
            )

    ship_package(spark)
    found = index.where(F.size("terms") > 0).mapInArrow(run, schema)
    place = F.row_number().over(Window.partitionBy("_query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(name.name, "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) with the highest score above 0 for each of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by doc_id, a missing one last.  Null and
    empty texts match nothing.  Repeated documents rank one after the other.  Queries that repeat in id and text
    count once; those that share an id but not the text are ranked apart.
    """
    items = queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    name = items.schema["item_id"]
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    ranked = []
    for i in range(n):
        rows = items.where(block == i).collect()
        own = [None if r.text is None else bytes(r.text) for r in rows]
        ranked.append(_ranked(docs, [r.item_id for r in rows], own, name, k))
    return reduce(DataFrame.unionByName, ranked)


def benchmark_search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
