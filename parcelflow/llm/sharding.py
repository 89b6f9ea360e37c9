"""Division of a corpus into shards of nearly equal bytes.

Records are ordered by a hash of their text, so that equal texts are neighbours and every shard is a
fair mixture of the corpus.

1. Keys are sampled with a probability in proportion to the records' sizes.  Quantiles of the sample
   cut the order into ranges of about equal bytes, of which there are many for each shard.
2. Every record is sent to its range.  A range that holds far more than its share, because very many
   records have one text, is subdivided: by a hash of the text, and by a hash of the record for texts
   with too many records to stay together.
3. Within its range, each record learns how many bytes come before it.  With the sizes of the earlier
   ranges that is its place among all bytes, which decides its shard.

The sample only steers the ranges; shards are cut by exact sums.  Equal texts stay in one shard
unless there are so many of them that they would upset its size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.workspace import materialize

RECORD_BYTES = 16
RANGE_ROWS = 500_000
SAMPLES_PER_RANGE = 30
#: Equal texts are kept together up to this share of a shard.
GROUP_SHARE = 0.02


def _splitters(records: DataFrame, total: int, n_ranges: int) -> np.ndarray:
    """Boundaries of ``n_ranges`` ranges of keys with about equal bytes, from a sample of bounded size."""
    share = F.lit(SAMPLES_PER_RANGE * n_ranges / max(total, 1)) * F.col("size")
    drawn = (F.pmod(F.xxhash64("key", "row"), F.lit(1 << 40)) / F.lit(float(1 << 40))) < share
    keys = np.sort([r.key for r in records.where(drawn).select("key").collect()])
    return np.unique(keys[np.arange(1, n_ranges) * len(keys) // n_ranges]) if len(keys) else keys.astype(np.int64)


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard (0 .. n_shards - 1) and slot for each row of ``docs`` (doc_id, text).

    size is the text's UTF-8 bytes and ``RECORD_BYTES``; a null text has no bytes.  Slots count the records of
    a shard from 0.  Repeated rows are records of their own.
    """
    text = F.coalesce("text", F.lit(""))
    records = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-records",
    )
    count, total = records.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    n_ranges = max(4 * n_shards, -(-count // RANGE_ROWS))
    splitters = records.sparkSession.sparkContext.broadcast(_splitters(records, total, n_ranges))

    @F.pandas_udf("int")
    def range_of(key):
        import pandas as pd

        return pd.Series(np.searchsorted(splitters.value, key.to_numpy(), "right"), dtype="int32")

    ranged = records.withColumn("range", range_of("key"))
    even = max(total // n_ranges, 1)
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    pieces = sizes.select("range", F.greatest(F.lit(1), F.round(F.col("bytes") / (2 * even))).cast("int").alias("pieces"))
    ranged = ranged.join(F.broadcast(pieces), "range")
    # At most n_shards / GROUP_SHARE texts are that large.
    groups = ranged.where("pieces > 1").groupBy("key").agg(F.sum("size").alias("bytes"))
    large = groups.where(F.col("bytes") > GROUP_SHARE * total / n_shards).select("key", F.lit(True).alias("large"))
    dealt = F.xxhash64(F.when(F.col("large"), F.col("row")).otherwise(F.col("key")))
    ranged = ranged.join(F.broadcast(large), "key", "left").withColumn("part", F.pmod(dealt, F.col("pieces")).cast("int"))
    ranged = ranged.drop("pieces", "large")

    totals = ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "range",
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
    )
    own = Window.partitionBy("range", "part").orderBy("key", "row")
    same_text = Window.partitionBy("range", "part", "key")
    placed = ranged.withColumns(
        {
            "end": F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, 0)),
            "place": F.row_number().over(own) - 1,
            "group_bytes": F.sum("size").over(same_text),
        }
    )
    placed = placed.withColumn("group_end", F.max("end").over(same_text)).join(F.broadcast(offsets), ["range", "part"])
    together = F.col("group_bytes") <= GROUP_SHARE * total / n_shards
    middle = F.when(together, F.col("group_end") - F.col("group_bytes") / 2).otherwise(F.col("end") - F.col("size") / 2)
    shard = F.least(F.floor((F.col("bytes_before") + middle) * n_shards / total), F.lit(n_shards - 1)).cast("int")
    placed = placed.select("doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("n_before") + F.col("place")).alias("place"))
    placed = materialize(placed, "shard-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    slot = (F.col("place") - F.col("first")).alias("slot")
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", slot)


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in forty shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), 40)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
