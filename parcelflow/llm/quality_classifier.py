"""A learnt quality score for documents, from word vectors that the corpus itself provides.

1. Random indexing: every word has a fixed sparse random vector, and a word's meaning is the sum of the
   random vectors of its neighbours, over all places in the corpus.  Words are hashed into ``BUCKETS``
   rows, so the table of vectors has the same size for every corpus.
2. A document is the mean of its words' vectors, their spread, and how many and how varied they are.
3. A network with one hidden layer learns labelled documents.  Its outputs are divided by a temperature
   fitted on labelled documents it has not learnt from, so that scores can be read as probabilities.

Words here are runs of letters and digits, as written, and runs of other marks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.words import RAW, hash_ranges, map_texts, mix
from parcelflow.workspace import materialize

BUCKETS = 1 << 14
WIDTH = 32
#: Neighbours on either side, and entries of +1 or -1 in a random vector.
REACH = 2
ENTRIES = 2
#: Numbers that describe a document.
POOLED = 2 * WIDTH + 3

_KIND = np.full(256, 2, np.int8)
_KIND[[b for b in range(256) if b > 127 or chr(b).isalnum()]] = 1
_KIND[list(b" \t\n\x0b\x0c\r")] = 0


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word of all texts, and where each text's words begin (one entry more than texts)."""
    buf = np.frombuffer(b"\n".join([t or b"" for t in texts]) + b"\n", np.uint8)
    kind = _KIND[buf]
    edge = np.flatnonzero(np.diff(kind, prepend=0))
    inside = kind[edge] > 0
    starts, ends = edge[inside], np.append(edge[1:], len(buf))[inside]
    place = np.concatenate([[0], np.cumsum([len(t or b"") + 1 for t in texts])])
    buckets = hash_ranges(buf, starts, ends, RAW) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.searchsorted(starts, place)


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of each bucket's random vector."""
    drawn = mix(np.arange(BUCKETS * ENTRIES, dtype=np.uint64)).reshape(BUCKETS, ENTRIES)
    return (drawn % np.uint64(WIDTH)).astype(np.int64), np.where(drawn >> np.uint64(63), 1.0, -1.0)


def neighbour_sums(texts: list[bytes | None]) -> np.ndarray:
    """BUCKETS x WIDTH sums of the random vectors of each word's neighbours."""
    buckets, first = tokens(texts)
    places, signs = _random_vectors()
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    at, value = [], []
    for step in range(1, REACH + 1):
        a, b = buckets[:-step], buckets[step:]
        near = owner[:-step] == owner[step:]
        for word, other in ((a[near], b[near]), (b[near], a[near])):
            for entry in range(ENTRIES):
                at.append(word * WIDTH + places[other, entry])
                value.append(signs[other, entry])
    sums = np.bincount(np.concatenate(at), np.concatenate(value), BUCKETS * WIDTH)
    return sums.reshape(BUCKETS, WIDTH)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all buckets, from every text of ``docs``; a bucket without neighbours is zero."""

    def compute(texts: list[bytes | None]) -> dict:
        sums = neighbour_sums(texts)
        used = np.flatnonzero(np.abs(sums).sum(axis=1))
        rows = [{"word": int(w), "sums": s} for w, s in zip(used, sums[used].astype(np.float32), strict=True)]
        return {"words": [rows] + [None] * (len(texts) - 1)}

    found = map_texts(docs, compute, "words array<struct<word: int, sums: array<float>>>", keep=())
    rows = found.select(F.explode("words").alias("w")).select("w.word", *[F.col("w.sums")[i].alias(f"c{i}") for i in range(WIDTH)])
    total = rows.groupBy("word").agg(*[F.sum(f"c{i}").alias(f"c{i}") for i in range(WIDTH)]).toPandas()
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    vectors[total["word"].to_numpy(np.int64)] = total.drop(columns="word").to_numpy(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: list[bytes | None], vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the vectors of each text's words, with the number and diversity of
    the words; zeros for a text without words."""
    buckets, first = tokens(texts)
    out = np.zeros((len(texts), POOLED), np.float32)
    for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        if b > a:
            own = np.bincount(buckets[a:b], minlength=0)
            used = np.flatnonzero(own)
            share, seen = own[used] / (b - a), vectors[used]
            mean = share @ seen
            spread = np.sqrt(np.maximum(share @ seen**2 - mean**2, 0))
            out[i] = np.concatenate([mean, spread, np.log1p([b - a, len(used), 1 / (share @ share)])])
    return out


@dataclass
class Network:
    """Two layers of weights, the scale of the inputs, and the temperature of the outputs."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum((x - self.centre) / self.scale @ a + b, 0) @ c + d

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 30, rate: float = 0.003) -> Network:
    """A network for the probability that ``y`` is 1, fitted with a fifth of the rows held back for the temperature.

    Without rows of both labels the score is the share of 1 everywhere, or 0.5 without any.
    """
    rng = np.random.default_rng(11)
    width = x.shape[1]
    if len(np.unique(y)) < 2:
        share = np.clip(y.mean(), 0.01, 0.99) if len(y) else 0.5
        flat = [np.zeros((width, hidden)), np.zeros(hidden), np.zeros(hidden), np.log(share / (1 - share))]
        return Network(np.zeros(width), np.ones(width), flat)
    order = rng.permutation(len(y))
    held, learnt = order[: len(y) // 5], order[len(y) // 5 :]
    weights = [rng.normal(0, (2 / width) ** 0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(())]
    net = Network(x[learnt].mean(0), x[learnt].std(0) + 1e-6, weights)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for _ in range(epochs):
        rng.shuffle(learnt)
        for rows in np.array_split(learnt, -(-len(learnt) // 128)):
            a, b, c, d = net.weights
            inputs = (x[rows] - net.centre) / net.scale
            inner = np.maximum(inputs @ a + b, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ c + d, -50, 50))) - y[rows]) / len(rows)
            back = error[:, None] * c * (inner > 0)
            slopes = [inputs.T @ back + 1e-4 * a, back.sum(0), inner.T @ error + 1e-4 * c, error.sum()]
            step += 1
            for i, (slope, (m, v)) in enumerate(zip(slopes, moments, strict=True)):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                net.weights[i] = net.weights[i] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    grid = np.geomspace(0.25, 8, 60)
    outputs = net.logits(x[held])
    if len(held):
        loss = [np.logaddexp(0, np.where(y[held] == 1, -1, 1) * outputs / t).mean() for t in grid]
        net.temperature = float(grid[int(np.argmin(loss))])
    return net


def held_out() -> Column:
    """Whether a document is kept out of learning, by a checksum of its id; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """doc_id, held_out and score (0 to 1) for each row of ``docs`` (doc_id, text).

    ``labels`` has doc_id and quality (1 good, 0 poor, null unknown).  Of the labelled documents that aren't held
    out, about ``max_labelled`` are learnt at most, chosen by a hash of their id.  Null and empty texts are scored too.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs))
    compute = lambda texts: {"vector": list(pooled(texts, vectors.value))}
    rows = materialize(map_texts(docs, compute, "vector array<float>"), "text-vectors")
    known = labels.where("quality is not null").select("doc_id", "quality").join(rows, "doc_id").where(~held_out())
    share = min(1.0, max_labelled / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(share * (1 << 20)))
    learnt = chosen.select("quality", "vector").orderBy("doc_id").collect()
    x = np.array([r.vector for r in learnt], float).reshape(len(learnt), POOLED)
    network = docs.sparkSession.sparkContext.broadcast(train(x, np.array([r.quality for r in learnt], float)))

    @F.pandas_udf("double")
    def score(vector: pd.Series) -> pd.Series:
        return pd.Series(network.value.scores(np.stack(vector.to_numpy())) if len(vector) else [], dtype="float64")

    return rows.select("doc_id", held_out().alias("held_out"), score("vector").alias("score"))


def quality_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and predicted label of each document."""
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
