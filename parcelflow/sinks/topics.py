"""Publishing messages to a topic.

``KafkaTopic`` writes through Spark's Kafka sink (the connector must be on the
classpath).  Spark's Kafka sink is at-least-once: a retried micro-batch sends its
messages again.  Publishing therefore puts the source position of each message
in a ``trace_id`` header; readers drop repeats with
``parcelflow.sources.topic.drop_redeliveries``, which makes delivery effectively
once.  ``LandedTopic`` writes the same rows -- the Kafka source's columns -- to a
batch-idempotent Parquet table, for backfills and tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.sinks.tables import BatchTable
from parcelflow.sources.topic import TRACE_HEADER


def message_columns(value: Column, trace: Column | None = None) -> list[Column]:
    """Kafka producer columns: no key, UTF-8 ``value`` and an optional trace header."""
    cols = [F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value")]
    if trace is not None:
        header = F.struct(F.lit(TRACE_HEADER).alias("key"), F.encode(trace, "UTF-8").alias("value"))
        cols.append(F.array(header).alias("headers"))
    return cols


class KafkaTopic:
    """One Kafka topic."""

    def __init__(self, servers: str, topic: str, **options: str):
        self.servers = servers
        self.topic = topic
        self.options = options

    def write(self, messages: DataFrame, batch_id: int | None = None) -> None:
        keep = [c for c in ("key", "value", "headers") if c in messages.columns]
        (
            messages.select(*keep).write.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("topic", self.topic)
            .option("includeHeaders", "true")
            .options(**self.options)
            .save()
        )


class LandedTopic:
    """A topic kept as Parquet rows with the Kafka source's columns."""

    def __init__(self, path: str, topic: str = "topic"):
        self.table = BatchTable(path)
        self.topic = topic

    def write(self, messages: DataFrame, batch_id: int = 0) -> None:
        cols = messages.columns
        headers = F.col("headers") if "headers" in cols else F.lit(None).cast(
            "array<struct<key:string,value:binary>>"
        )
        if "ordinal" in cols:
            partition, offset = F.lit(0), F.col("ordinal")
        else:  # each task appends to a partition of its own; a retried batch replaces its rows
            partition = F.spark_partition_id()
            offset = F.lit(batch_id).cast("long") * (1 << 33) + F.monotonically_increasing_id() % (1 << 33)
        sent_at = F.col("timestamp") if "timestamp" in cols else F.current_timestamp()
        rows = messages.select(
            "key", "value", F.lit(self.topic).alias("topic"), partition.alias("partition"), offset.alias("offset"),
            headers.alias("headers"),
            sent_at.alias("timestamp"), F.lit(0).alias("timestampType"),
        )
        self.table.write(rows, batch_id)
