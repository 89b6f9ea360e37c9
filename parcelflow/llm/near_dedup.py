"""Near-duplicate documents by the overlap of their word shingles.

A document is the set of its distinct runs of ``shingle_words`` words.  Two documents are
linked if the intersection of their sets has at least ``percent`` % of the size of the
union; linked documents form groups, of which the smallest doc_id stays.

1. Each set gets a sketch by fast similarity sketching: in every round each shingle is
   hashed into one of the places, and a place keeps the smallest value of the first round
   that reached it.  Rounds go on until all places are filled, which later rounds force one
   place at a time, so even a set of one shingle fills them all.  Two sketches agree in a
   share of places that is close to the sets' similarity.
2. Bands of the sketch are hashed.  Their number is such that a pair that is just linked
   misses all of them with a probability under one in a million.  Sets that share a band are
   candidates, and candidates of candidates form a cluster.
3. Texts of each cluster meet in one task, which intersects the full sets exactly.  A large
   cluster is cut into blocks, and every pair of blocks meets in a task of its own.  Only
   enough links to connect each group leave a task, so large groups of near copies don't grow
   into all their pairs.

Documents with equal sets are one node throughout, so exact copies cost nothing extra.  A family
of m different texts of more than ``BLOCK_SETS`` needs (m / BLOCK_SETS)**2 / 2 tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.columns import keeps_columns
from parcelflow.llm.components import connected_components
from parcelflow.llm.words import SPACED_FOLDED, Words, map_texts, mix, per_text, repeats
from parcelflow.workspace import materialize

BAND_ROWS = 7
MISS_PROBABILITY = 1e-6
#: Size of a block of a cluster: different sets, and shingles in all.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 1_000_000


def shingles(texts: list[bytes | None], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of each distinct shingle, by owner."""
    words = Words(texts, SPACED_FOLDED)
    at, hashes = words.windows(k)
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < k))
    owner = np.concatenate([words.owner()[at], short])
    hashes = np.concatenate([hashes, np.array([words.window_hash(i) for i in short], np.uint64)])
    order = np.argsort(owner, kind="stable")
    owner, hashes = owner[order], hashes[order]
    _, later = repeats(owner, hashes)
    return owner[~later], hashes[~later]


def sketches(owner: np.ndarray, hashes: np.ndarray, n: int, places: int) -> np.ndarray:
    """Fast similarity sketches (n x places) of ``n`` sets; an empty set's places stay at the maximum."""
    empty = np.uint64(2**64 - 1)
    found = np.full((n, places), empty)
    flat = found.reshape(-1)
    for i in range(2 * places):
        if not len(hashes):
            break
        drawn = mix(hashes + np.uint64((i + 1) * 0xD6E8FEB86659FD93 % 2**64))
        place = (drawn >> np.uint64(32)) % np.uint64(places) if i < places else np.uint64(i - places)
        value = np.uint64(i << 32) | (drawn & np.uint64(0xFFFFFFFF))
        np.minimum.at(flat, (owner * places + np.asarray(place).astype(np.int64)), value)
        open_ = (found == empty).any(axis=1)[owner]
        if not open_.all():
            owner, hashes = owner[open_], hashes[open_]
    return found


def n_bands(percent: int) -> int:
    return math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _sketched(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """doc_id, row_key, n_shingles, set_id (null: empty set) and bands of each row."""
    bands = n_bands(percent)

    def compute(texts: list[bytes | None]) -> dict:
        owner, hashes = shingles(texts, shingle_words)
        sizes = np.bincount(owner, minlength=len(texts))
        first = np.concatenate([[0], np.cumsum(sizes)])
        set_ids = mix(per_text(mix(hashes), first)).view(np.int64)
        rows = sketches(owner, hashes, len(texts), bands * BAND_ROWS).reshape(len(texts), bands, BAND_ROWS)
        keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), rows.shape[:2]).copy()
        for r in range(BAND_ROWS):
            keys = mix(keys * np.uint64(31) + rows[:, :, r])
        full = sizes > 0
        return {
            "n_shingles": sizes,
            "set_id": [int(s) if ok else None for s, ok in zip(set_ids, full, strict=True)],
            "bands": [k if ok else k[:0] for k, ok in zip(keys.view(np.int64), full, strict=True)],
        }

    source = docs.select("doc_id", "text", _row_key().alias("row_key"))
    schema = "n_shingles long, set_id long, bands array<long>"
    return materialize(map_texts(source, compute, schema, keep=("doc_id", "row_key")), "sketches")


def _clusters(sketched: DataFrame) -> DataFrame:
    """(node, root) of sets that are candidates of each other."""
    rows = sketched.select("set_id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low != high")
    return connected_components(rows.join(shared, "band").select(F.col("set_id").alias("a"), F.col("low").alias("b")))


def _meetings(docs: DataFrame, sketched: DataFrame, clusters: DataFrame) -> DataFrame:
    """Texts of the clusters' sets, with the task where they meet: (task, cluster, set_id, text)."""
    sets = sketched.groupBy("set_id").agg(F.min("row_key").alias("row_key"), F.max("n_shingles").alias("n"))
    members = clusters.union(clusters.select("root", "root").distinct()).toDF("set_id", "cluster").join(sets, "set_id")
    members = materialize(members, "clusters")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("m"), F.sum("n").alias("n_all"))
    parts = F.ceil(F.greatest(F.col("m") / BLOCK_SETS, F.col("n_all") / BLOCK_SHINGLES)).cast("int")
    sizes = sizes.select("cluster", parts.alias("parts"))
    whole = members.agg(F.sum("n")).first()[0] or 0
    bin_ = F.pmod(F.xxhash64("cluster"), F.lit(-(-whole // BLOCK_SHINGLES) * 4 or 1))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: i != own)
    pairs = F.transform(others, lambda i: F.xxhash64("cluster", F.least(i, own), F.greatest(i, own)))
    placed = members.join(sizes, "cluster").select(
        "cluster", "set_id", "row_key", F.explode(F.when(F.col("parts") == 1, F.array(bin_)).otherwise(pairs)).alias("task")
    )
    # The members grow with the corpus, so they are never broadcast.
    return docs.select(_row_key().alias("row_key"), "text").join(placed.hint("shuffle_hash"), "row_key").drop("row_key")


def _links(table: pa.Table, k: int, percent: int) -> pa.Table:
    """Enough of the links between the sets of each cluster to connect its groups."""
    cluster = np.asarray(table["cluster"])
    set_id, first = np.unique(np.asarray(table["set_id"]), return_index=True)
    texts = [t.encode() for t in table["text"].take(pa.array(first)).to_pylist()]
    owner, hashes = shingles(texts, k)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    order = np.argsort(cluster[first], kind="stable")
    a, b = [], []
    for own in np.split(order, np.flatnonzero(np.diff(cluster[first][order])) + 1):
        group = _groups([hashes[bounds[i] : bounds[i + 1]] for i in own], percent)
        linked = np.flatnonzero(group != np.arange(len(own)))
        a.append(set_id[own[linked]])
        b.append(set_id[own[group[linked]]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that links lead to."""
    m, sizes = len(sets), np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(m), sizes)
    shared = np.bincount(column)[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    row, order = row[shared], np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, step = np.zeros((m, m), np.float32), max(1, (1 << 22) // m)
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + step + 1, step))
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        block = np.zeros((m, min(step, column[hi - 1] - i * step + 1) if hi > lo else 0), np.float32)
        block[row[lo:hi], column[lo:hi] - i * step] = 1
        common += block @ block.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    group, before = np.arange(m), None
    while before is None or (group != before).any():
        before = group
        group = np.where(linked, group[None, :], m).min(axis=1)
        group = group[group]
    return group


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, row_key, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id of the row's group; kept marks the rows that have it.
    Null and empty texts have no shingles and are alone; a text of fewer words than a shingle is one
    shingle.  Repeated rows share their fate.  A null doc_id is never a component_id beside others;
    rows of a group without any id are all kept.
    """
    sketched = _sketched(docs, shingle_words, percent)
    meetings = _meetings(docs, sketched, _clusters(sketched))
    links = meetings.groupBy("task").applyInArrow(lambda t: _links(t, shingle_words, percent), "a long, b long")
    groups = materialize(connected_components(links), "near-groups")
    grouped = sketched.drop("bands").join(groups, sketched.set_id == groups.node, "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_id"))
    lowest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    lowest = lowest.withColumnRenamed("root", "root_")
    out = grouped.join(lowest, F.col("root") == F.col("root_"), "left")
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("lowest"))
    return out.select(
        "doc_id", "row_key", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


@keeps_columns
def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Rows of ``docs`` without those that have a near copy with a smaller doc_id, with all columns."""
    gone = near_duplicates(docs, shingle_words, percent).where("not kept").select(F.col("row_key").alias("_row_key"))
    return docs.join(gone.hint("shuffle_hash"), _row_key() == F.col("_row_key"), "left_anti")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, shingle_words=3, percent=85).drop("row_key")
