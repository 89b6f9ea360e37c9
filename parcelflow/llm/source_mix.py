"""Mixing the sources of a corpus in chosen shares.

A training run reads a fixed number of words, of which each source supplies a share.  Small good
sources are read several times, large ones in part:

1. Each source gets a target by its weight.  No source is read more than ``max_repeats`` times, and
   what it can't supply goes to the others by their weights.
2. Every document gets a random key, a hash of its id and text.  Keys of a source are sorted in ranges,
   and prefix sums of words, first over ranges and then within them, give each document's place in the
   shuffled source.
3. A source is read as often as it fits into its target, and once more up to the word at which the target
   is reached.

Sources may differ in size by any factor: the ranges of a large one are as many tasks as needed.  All work
is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: Ranges of each source, as a power of two. One of 10 billion documents has 2.4 million in a range.
RANGE_BITS = 12


def _named(source: str = "source") -> Column:
    """A source's name that tells null from every text."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = 3, budget: int | None = None) -> DataFrame:
    """_source, source_size and target of each row of ``sizes`` (_source, source_size).

    Targets are the same multiple of all weights, but at most ``max_repeats`` times the size.  They add up
    to ``budget`` words (all words of the corpus by default) if the sources with a weight can supply them.
    ``weights`` has a weight for each source; repeated rows add up, missing and negative ones count as 0.
    """
    own = weights.groupBy(_named().alias("_source")).agg(F.sum(F.greatest(F.col("weight").cast("double"), F.lit(0.0))).alias("_w"))
    most = F.col("source_size") * float(max_repeats)
    every = Window.partitionBy()
    table = sizes.join(own, "_source", "left").select(
        "_source", "source_size", most.alias("_most"), F.coalesce("_w", F.lit(0.0)).alias("_w"),
        (F.sum("source_size").over(every) if budget is None else F.lit(budget)).cast("double").alias("_budget"),
    )
    # In this order the sources reach their limits as the common multiple grows.  After each one the others share
    # what is left; the largest of these multiples is the one at which nobody else is above the limit.
    full = Window.orderBy(F.col("_most") / F.nullif("_w", F.lit(0.0)), "_source")
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    supplied = F.coalesce(F.sum(F.when(F.col("_w") > 0, F.col("_most"))).over(before), F.lit(0.0))
    multiple = (F.col("_budget") - supplied) / F.nullif(F.sum("_w").over(after), F.lit(0.0))
    shared = table.withColumn("_multiple", F.when(F.col("_w") > 0, multiple))
    target = F.least("_most", F.coalesce(F.max("_multiple").over(every), F.lit(0.0)) * F.col("_w"))
    return shared.select("_source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, max_repeats: int = 3, budget: int | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """How many words of each row of ``docs`` (doc_id, text, source) the mix reads.

    Returns doc_id, source, size (words of the text), source_size, target (of its source), taken (words
    read, repeats counted) and the ``keep`` columns.  A document is read whole, as often as any other of its
    source or once more; the one at which the target is reached gives its first words only.  Null and empty
    texts have no words, and documents without a source are a source of their own.  The result depends on
    the rows alone, not on their order; rows that repeat in full have places of their own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.xxhash64("doc_id", "text")
    rows = docs.select(
        "doc_id", "source", *keep, _named().alias("_source"), size.alias("size"), key.alias("_key"),
        F.shiftrightunsigned(key, 64 - RANGE_BITS).alias("_range"),
    )
    if not keep:  # a few numbers for each text, so that the texts are read once
        rows = materialize(rows, "document-sizes")
    ranges = rows.groupBy("_source", "_range").agg(F.sum("size").alias("_words"))
    sizes = ranges.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    by_range = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_source", "_range", F.coalesce(F.sum("_words").over(by_range), F.lit(0)).alias("_start"))
    starts = starts.join(source_targets(sizes, weights, max_repeats, budget), "_source")

    by_key = Window.partitionBy("_source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_start") + F.coalesce(F.sum("size").over(by_key), F.lit(0))
    goal = F.round("target").cast("long")
    rounds = F.coalesce(F.floor(goal / F.nullif("source_size", F.lit(0))), F.lit(0))
    placed = rows.join(starts, ["_source", "_range"]).withColumn("_before", before)
    partly = F.greatest(F.lit(0), F.least(F.col("size"), goal - rounds * F.col("source_size") - F.col("_before")))
    taken = (rounds * F.col("size") + partly).cast("long")
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), *keep)


def mixed_texts(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, budget: int | None = None) -> DataFrame:
    """The texts of the mix: doc_id, source, copy (from 0), n_words and text, a row for each reading of a document."""
    mix = mix_sources(docs, weights, max_repeats, budget, keep=("text",)).where("taken > 0")
    copies = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    read = mix.select("*", F.explode(copies).alias("copy"))
    n = F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size")).cast("int")
    text = F.regexp_replace("text", "^" + SPACE, "")
    parts = F.split(text, SPACE, n + 1)
    start = F.left(text, F.length(text) - F.length(F.element_at(parts, -1)))
    cut = F.when(n < F.col("size"), F.regexp_replace(start, SPACE + "$", "")).otherwise(F.col("text"))
    return read.select("doc_id", "source", "copy", n.cast("long").alias("n_words"), cut.alias("text"))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when the sources weigh 1, 2 and 3 in turn, by name."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = docs.select("source").distinct().select("source", (place % 3 + 1).alias("weight"))
    return mix_sources(docs, weights).select("doc_id", "size", "source_size", "target", "taken", "source")
