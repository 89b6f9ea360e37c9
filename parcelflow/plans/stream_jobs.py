"""Streaming forms of the jobs.  Each function starts a streaming query and
returns it; outputs and checkpoints are paths given by the caller, so a stopped
job resumes from its checkpoint without repeating or losing input.

Archive jobs read an archive folder (``dt=<day>/hour=<h>/`` files) as files
arrive; topic jobs read any stream with the Kafka source's columns (a live
subscription, or a landed topic folder).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelflow.functions.codec import encode_record
from parcelflow.operators.ordered import CHUNKS, COARSE, with_integer_chunks
from parcelflow.sinks.tables import BatchTable, SnapshotTable
from parcelflow.sinks.topics import message_columns
from parcelflow.sources.archive import partition_filter, partition_glob
from parcelflow.plans.archive_jobs import CHOSEN_HOURS
from parcelflow.plans.replay_jobs import DISPATCH_HOUR, PROGRESS_EVERY, TRACKING_DAY
from parcelflow.sources.topic import topic_records, trace_id
from parcelflow.sources.waybills import POSITION, waybill_records, with_record_ordinal
from parcelflow.streaming.replay import Clock, replay, wall_clock
from parcelflow.streaming.running import ARCHIVE_ORDER, ARRIVAL_ORDER, Order, running_stream
from parcelflow.streaming.seen import SeenOffsets
from parcelflow.streaming.sources import archive_stream
from parcelflow.streaming.windows import event_window_stream, live_arrival_windows


def _chosen_files(spark: SparkSession, archive_root: str, hours: Mapping, max_files: int) -> DataFrame:
    stream = archive_stream(spark, archive_root, glob=partition_glob(hours), max_files=max_files)
    return stream.where(partition_filter(hours))


def goods_running_stream(
    spark: SparkSession, archive_root: str, out: str, checkpoint: str, hours: Mapping = CHOSEN_HOURS,
    max_files: int = 64, trigger: dict | None = None,
) -> StreamingQuery:
    """Per record of the chosen hours, the running weight total of its goods name."""
    return running_stream(
        _chosen_files(spark, archive_root, hours, max_files),
        lambda batch, _: waybill_records(batch, ["goods_name", "calc_weight"]),
        out, checkpoint, "goods_name", [*POSITION, "goods_name"], ARCHIVE_ORDER, "calc_weight", "running_weight", trigger,
    )


def signed_product_running_stream(
    spark: SparkSession, archive_root: str, out: str, checkpoint: str, hours: Mapping = CHOSEN_HOURS,
    max_files: int = 64, trigger: dict | None = None,
) -> StreamingQuery:
    """Per signed-for record (sign type not null, not 10) of the chosen hours, the
    running weight total of its product type."""

    def signed(batch: DataFrame, _: int) -> DataFrame:
        return waybill_records(batch, ["product_type_name", "calc_weight", "sign_type"]).where("sign_type <> 10")

    return running_stream(
        _chosen_files(spark, archive_root, hours, max_files), signed, out, checkpoint, "product_type_name",
        [*POSITION, "product_type_name"], ARCHIVE_ORDER, "calc_weight", "running_weight", trigger,
    )


def _new_records(seen: SeenOffsets, columns: list[str]) -> Callable[[DataFrame, int], DataFrame]:
    """Decodes the messages of a micro-batch that no earlier one had."""

    def records(batch: DataFrame, batch_id: int) -> DataFrame:
        found = topic_records(seen.new_messages(batch, batch_id), columns)
        seen.remember(batch, batch_id)
        return found

    return records


def topic_product_counts_stream(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Per topic message, the running count of its product type."""
    records = _new_records(SeenOffsets(f"{checkpoint}-seen"), ["product_type_name"])
    return running_stream(messages, records, out, checkpoint, "product_type_name",
                          ["partition", "offset", "product_type_name"], ARRIVAL_ORDER, None, "running_count", trigger)


def topic_goods_weight_stream(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Per topic message, the running weight total of its goods name."""
    records = _new_records(SeenOffsets(f"{checkpoint}-seen"), ["goods_name", "calc_weight"])
    return running_stream(messages, records, out, checkpoint, "goods_name",
                          ["partition", "offset", "goods_name"], ARRIVAL_ORDER, "calc_weight", "running_weight", trigger)


def totals_stream(
    records: DataFrame, key: str, table: BatchTable, checkpoint: str, value: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """An updating result table of count (and exact sum of ``value``) per key:
    each trigger writes the new totals of the keys it touched."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if value:
        aggs.insert(0, F.sum(value).cast("decimal(38,6)").alias("total"))
    updated = records.groupBy(key).agg(*aggs)
    return (
        updated.writeStream.outputMode("update").foreachBatch(lambda df, bid: table.write(df, bid))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )


def latest_totals(spark: SparkSession, table: BatchTable, key: str) -> DataFrame:
    """Current state of an updating result table: each key's row from its latest batch."""
    rows = table.read(spark)
    cols = [c for c in rows.columns if c not in (key, "batch")]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("__r"))
    return latest.select(key, *[F.col(f"__r.{c}").alias(c) for c in cols])


def event_windows_stream(messages: DataFrame, out: str, late: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """30 s event-time windows (offset 5 s) per product type, written once each to ``out``, and the late messages to ``late``."""
    return event_window_stream(messages, BatchTable(out), BatchTable(late), checkpoint, trigger=trigger)


def live_arrival_stream(messages: DataFrame, out: str, checkpoint: str, interval: str = "1 second") -> StreamingQuery:
    """5 s wall-clock arrival windows (offset 2 s) per product type, closed on time."""
    return live_arrival_windows(messages, BatchTable(out), checkpoint, interval=interval)


def publish_records(records: DataFrame, topic, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish waybill records as keyless flat JSON messages, each with a
    ``trace_id`` header holding its source position, so readers can drop
    messages sent again by a retried batch."""
    position = F.concat_ws(":", F.col("file_name"), F.col("row_index").cast("string"),
                           F.col("element_index").cast("string"))
    msgs = records.select(*message_columns(encode_record(), position))

    def handle(batch: DataFrame, batch_id: int) -> None:
        topic.write(batch, batch_id)

    return (
        msgs.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def replay_stream(
    spark: SparkSession, archive_root: str, partitions: Mapping, topic, progress: BatchTable, checkpoint: str,
    every: int = PROGRESS_EVERY, max_files: int = 64, trigger: dict | None = None, clock: Clock = wall_clock,
    start: dt.datetime | None = None,
) -> StreamingQuery:
    """Replay the chosen partitions of an archive folder to ``topic`` unchanged,
    with every-Nth progress rows; resumable from ``checkpoint``."""
    stream = _chosen_files(spark, archive_root, partitions, max_files)
    return replay(stream, topic, progress, checkpoint, every, trigger, clock, start)


def dispatch_hour_replay_stream(spark: SparkSession, archive_root: str, topic, progress: BatchTable, checkpoint: str,
                                **options) -> StreamingQuery:
    """One hour of the dispatch archive (2023-05-10, hour 0) to a topic; options as for ``replay_stream``."""
    return replay_stream(spark, archive_root, DISPATCH_HOUR, topic, progress, checkpoint, **options)


def tracking_day_replay_stream(spark: SparkSession, archive_root: str, topic, progress: BatchTable, checkpoint: str,
                               **options) -> StreamingQuery:
    """One whole day of the tracking archive (2023-05-09), hour by hour, to a topic; options as for ``replay_stream``."""
    return replay_stream(spark, archive_root, TRACKING_DAY, topic, progress, checkpoint, **options)


def publish_archive(
    spark: SparkSession, archive_root: str, topic, checkpoint: str, hours: Mapping = CHOSEN_HOURS,
    max_files: int = 64, trigger: dict | None = None,
) -> StreamingQuery:
    """Publish every record of the chosen hours as a keyless flat JSON message, in archive order.

    The ``trace_id`` header holds the record's ordinal, by which readers know messages that a retried batch
    has sent again."""
    sent = SnapshotTable(f"{checkpoint}-sent", "n_records long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = sent.before(batch.sparkSession, batch_id).first()
        n = earlier[0] if earlier else 0
        records = waybill_records(batch, None).persist()
        try:
            ordered = with_record_ordinal(records).withColumn("ordinal", F.col("ordinal") + n)
            topic.write(ordered.select(*message_columns(encode_record(), F.col("ordinal").cast("string")), "ordinal"), batch_id)
            sent.write(records.agg((F.count("*") + n).alias("n_records")), batch_id)
        finally:
            records.unpersist()

    stream = _chosen_files(spark, archive_root, hours, max_files)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def published_product_counts_stream(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per record that ``publish_archive`` has sent, its fields and the running count of its product type.

    A message delivered again counts once.  Messages must come in the order of their ordinals, or at least
    each micro-batch after all ordinals of the one before it."""
    seen = SeenOffsets(f"{checkpoint}-seen")

    def records(batch: DataFrame, batch_id: int) -> DataFrame:
        ordinal = trace_id().cast("string").cast("long")
        numbered = batch.withColumn("partition", F.lit(0)).withColumn("offset", ordinal)
        found = topic_records(seen.new_messages(numbered, batch_id))
        seen.remember(numbered, batch_id)
        return with_integer_chunks(found.withColumnRenamed("offset", "ordinal"), "ordinal")

    columns = ["ordinal", "waybill_no", "send_time", "calc_weight", "product_type_name"]
    order = Order(CHUNKS, ["ordinal"], COARSE)
    return running_stream(messages, records, out, checkpoint, "product_type_name", columns, order, None, "running_count", trigger)
