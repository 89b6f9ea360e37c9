"""Replaying an archive to a topic, with every-Nth progress reports.

One read of the archive feeds both outputs: each micro-batch is persisted, its
messages are written to the topic unchanged, and those whose running count is a
multiple of N are reported with the count, the milliseconds since the replay
started, and the content.

The count and the clock go on across micro-batches and restarts: a batch starts
from what the batch before it left, so a retried batch gets the same ordinals and
its outputs replace themselves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelflow.operators.ordered import MAX_BEFORE, Running, running_aggregates
from parcelflow.operators.progress import check_every
from parcelflow.schema import ARCHIVE_CHUNK, ARCHIVE_ROW_ORDER
from parcelflow.sinks.tables import BatchTable, SnapshotTable
from parcelflow.sinks.topics import message_columns
from parcelflow.sources.archive import with_row_ordinal

#: Adds ``sent_at``, the time at which each archive row is sent; gets the latest time shown before.
Clock = Callable[[DataFrame, dt.datetime], DataFrame]


def wall_clock(rows: DataFrame, before: dt.datetime) -> DataFrame:
    """The present, for live runs."""
    return rows.withColumn("sent_at", F.lit(dt.datetime.now(dt.timezone.utc)))


def recorded_clock(rows: DataFrame, before: dt.datetime) -> DataFrame:
    """The time at which the archiver received the row."""
    return rows.withColumn("sent_at", F.col("source_time"))


def rising_clock(rows: DataFrame, before: dt.datetime) -> DataFrame:
    """As ``recorded_clock``, but never running back."""
    spec = Running("__latest", MAX_BEFORE, "source_time")
    rows = running_aggregates(rows, ARCHIVE_CHUNK, ARCHIVE_ROW_ORDER, [spec])
    return rows.withColumn("sent_at", F.greatest("source_time", "__latest", F.lit(before))).drop("__latest")


def replay(
    stream: DataFrame, topic, progress: BatchTable, checkpoint: str, every: int = 10_000,
    trigger: dict | None = None, clock: Clock = wall_clock, start: dt.datetime | None = None,
) -> StreamingQuery:
    """Start the replay of an archive stream to ``topic`` with progress rows
    ``(ordinal, elapsed_ms, content)`` in ``progress``.

    Times count from ``start``, by default the wall clock at the first batch."""
    check_every(every)
    state = SnapshotTable(f"{checkpoint}-clock", "n_rows long, started_at timestamp, shown timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Read back as epoch values, which no time zone changes.
        earlier = state.before(spark, batch_id).selectExpr("n_rows", "unix_micros(started_at) t0", "unix_micros(shown) t1").first()
        first = start or dt.datetime.now(dt.timezone.utc)
        n, started, shown = (earlier[0], _instant(earlier[1]), _instant(earlier[2])) if earlier else (0, first, first)
        batch = batch.select(*ARCHIVE_CHUNK, "row_index", "source_time", "message_body").persist()
        try:
            rows = clock(with_row_ordinal(batch).withColumn("ordinal", F.col("ordinal") + n), shown).persist()
            topic.write(rows.select(*message_columns(F.col("message_body")), "ordinal", F.col("sent_at").alias("timestamp")), batch_id)
            elapsed = F.floor((F.unix_micros("sent_at") - F.unix_micros(F.lit(started))) / 1000).cast("long")
            report = rows.where(F.col("ordinal") % every == 0)
            progress.write(report.select("ordinal", elapsed.alias("elapsed_ms"), F.col("message_body").alias("content")), batch_id)
            latest = F.greatest(F.max("sent_at"), F.lit(shown)).alias("shown")
            state.write(rows.agg((F.count("*") + n).alias("n_rows"), F.lit(started).alias("started_at"), latest), batch_id)
            rows.unpersist()
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _instant(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
