"""The waybill topic: one flat JSON waybill record per Kafka message.

Rows carry the columns of Spark's Kafka source (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``, ``headers``), whether
they come from a live subscription or from a landed copy of the topic.  Arrival
order is ``timestamp``, then ``partition``, then ``offset``.

A row that repeats an earlier ``(topic, partition, offset)`` is the same message
landed twice and counts once.  A *redelivery* -- the same value sent again at a
new offset -- is a separate message unless :func:`drop_redeliveries` removes it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions.codec import decode_record, message_reason, rows_with, utf8_text, with_object
from parcelflow.schema import CORE_COLUMNS

MESSAGE_ID = ["topic", "partition", "offset"]
ARRIVAL = ["timestamp", "partition", "offset"]
TRACE_HEADER = "trace_id"


def read_landed_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed copy of a topic (Parquet with the Kafka source's columns)."""
    return spark.read.parquet(path)


def kafka_options(servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options that subscribe to one topic from the earliest offset."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest", **extra}


def read_topic_stream(spark: SparkSession, servers: str, topic: str, **extra: str) -> DataFrame:
    """Live subscription to one topic from the earliest offset (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, **extra)).load()


def read_topic_batch(spark: SparkSession, servers: str, topic: str, **extra: str) -> DataFrame:
    """Everything currently in one topic, as a batch (needs the Kafka connector)."""
    opts = kafka_options(servers, topic, endingOffsets="latest", **extra)
    return spark.read.format("kafka").options(**opts).load()


def landed_once(messages: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.  On a stream, the state store remembers
    the id of every message."""
    return messages.dropDuplicates(MESSAGE_ID)


def drop_redeliveries_stream(messages: DataFrame) -> DataFrame:
    """A stream of messages without those landed twice or sent again with the trace header
    of an earlier one.

    The state store remembers every message: a partition may lag behind the others by any
    time, so no id can be forgotten without risking a loss or a repeat."""
    position = F.concat_ws("/", *MESSAGE_ID).cast("binary")
    once = landed_once(messages).withColumn("__once", F.coalesce(trace_id(), position))
    return once.dropDuplicates(["__once"]).drop("__once")


def usable_records(messages: DataFrame, columns: Iterable[str] | None = CORE_COLUMNS) -> DataFrame:
    """``topic_records`` of a batch, one per ``(topic, partition, offset)``.

    Messages are decoded first, so that only the chosen fields are shuffled to find
    those landed twice."""
    parsed = with_object(messages, utf8_text(F.col("value")), "__obj")
    usable = F.col("__obj").isNotNull().alias("__usable")
    records = parsed.select(*MESSAGE_ID, "timestamp", usable, *decode_record("__obj", columns))
    return landed_once(records).where("__usable").drop("__usable")


def topic_records(messages: DataFrame, columns: Iterable[str] | None = CORE_COLUMNS, strict: bool = False) -> DataFrame:
    """Decode each usable message into a waybill record (``topic``, ``partition``,
    ``offset``, ``timestamp`` and the chosen fields).  Undecodable values are skipped, or fail
    the job when ``strict``."""
    src = with_object(messages, utf8_text(F.col("value")), "__obj")
    if strict:
        check = F.when(
            F.col("__obj").isNull(),
            F.raise_error(F.concat(F.lit("undecodable message at partition "), F.col("partition").cast("string"),
                                   F.lit(" offset "), F.col("offset").cast("string"))),
        )
        src = src.where(check.isNull())
    else:
        src = rows_with(src, F.col("__obj"), "__usable").drop("__obj").withColumnRenamed("__usable", "__obj")
    return src.select("topic", "partition", "offset", "timestamp", *decode_record("__obj", columns))


def topic_quarantine(messages: DataFrame) -> DataFrame:
    """Messages whose value cannot be decoded, with ``reason`` (``null_value`` or
    ``not_json``)."""
    parsed = with_object(messages, utf8_text(F.col("value")), "__obj")
    return rows_with(parsed, message_reason(F.col("value"), F.col("__obj")), "reason").drop("__obj")


def trace_id(headers: str = "headers", key: str = TRACE_HEADER):
    """Bytes of the first header whose key is exactly ``key``; null when none."""
    return F.try_element_at(F.filter(F.col(headers), lambda h: h["key"] == F.lit(key)), F.lit(1))["value"]


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """Keep one row per message, and drop messages whose trace header repeats that
    of an earlier message in arrival order.  Messages without a trace header are
    all kept.  Each trace's messages meet in one window partition (a handful of
    redeliveries); the rest only lose landed-twice copies."""
    traced = messages.withColumn("__trace", trace_id())
    w = Window.partitionBy("__trace").orderBy(*ARRIVAL)
    first = (
        traced.where(F.col("__trace").isNotNull())
        .withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )
    untraced = landed_once(traced.where(F.col("__trace").isNull()))
    return first.unionByName(untraced).drop("__trace")

