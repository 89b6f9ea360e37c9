"""Window jobs as streams.

* Event-time windows: the watermark follows the largest event time seen, message
  by message and with no delay; a window is emitted once, when the watermark passes
  its end, and messages for closed windows go to a table of their own.  Each
  micro-batch is a batch job that goes on from the watermark and the open windows of
  the one before it, so where the batches are cut changes no result.
* Arrival-time (processing-time) windows on live traffic: arrival is the wall
  clock at ingestion, and a window is emitted when its end passes even if no more
  input comes.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelflow.functions.timefmt import event_time, format_utc
from parcelflow.operators.ordered import CHUNKS, COARSE, MAX_BEFORE, Running, running_aggregates, with_time_chunks
from parcelflow.operators.windows import is_late, with_window
from parcelflow.sinks.tables import BatchTable, SnapshotTable
from parcelflow.sources.topic import ARRIVAL, topic_records
from parcelflow.streaming.seen import SeenOffsets


def event_window_stream(
    messages: DataFrame, counts: BatchTable, late: BatchTable, checkpoint: str, size_ms: int = 30_000, offset_ms: int = 5_000,
    key: str = "product_type_name", trigger: dict | None = None,
) -> StreamingQuery:
    """Count a topic stream's messages per ``key`` in offset event-time windows, and put the late ones aside.

    Event time is ``send_time``, else the arrival ``timestamp``.  A message landed twice (same partition and
    offset) counts once.  ``counts`` gets each window once, when the watermark has passed its end: its bounds, also
    as UTC text, key, ``n`` and the time of writing.  ``late`` gets the messages whose window was closed when they
    came, with the watermark that they missed.  Every usable message is in a window, open or written, or late."""
    seen = SeenOffsets(f"{checkpoint}-seen")
    reached = SnapshotTable(f"{checkpoint}-watermark", "total timestamp")
    windows = SnapshotTable(f"{checkpoint}-open", f"window_start timestamp, window_end timestamp, `{key}` string, n long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, start = batch.sparkSession, reached.before(batch.sparkSession, batch_id)
        records = topic_records(seen.new_messages(batch, batch_id), ["send_time", key])
        records = records.withColumn("event_time", event_time(F.col("send_time"), F.col("timestamp")))
        records = with_time_chunks(records, "timestamp").persist()
        spec = Running("watermark", MAX_BEFORE, "event_time", start=start)
        stamped = with_window(running_aggregates(records, CHUNKS, ARRIVAL, [spec], COARSE), "event_time", size_ms, offset_ms)
        stamped = stamped.withColumn("late", is_late(F.col("window_end"), F.col("watermark"))).persist()
        try:
            late.write(stamped.where("late").select("partition", "offset", key, "event_time", "window_start", "watermark"), batch_id)
            group = ["window_start", "window_end", key]
            own = stamped.where("not late").groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
            found = windows.before(spark, batch_id).unionByName(own).groupBy(*group).agg(F.sum("n").alias("n")).persist()
            times = start.unionByName(records.select(F.col("event_time").alias("total")))
            reached.write(times.agg(F.max("total").alias("total")), batch_id)
            now = reached.before(spark, batch_id + 1).select(F.unix_micros("total")).first()[0]
            closed = F.coalesce(is_late(F.col("window_end"), F.timestamp_micros(F.lit(now).cast("long"))), F.lit(False))
            texts = [format_utc(F.col("window_start")).alias("start_text"), format_utc(F.col("window_end")).alias("end_text")]
            counts.write(found.where(closed).select(*group, "n", *texts, F.current_timestamp().alias("fired_at")), batch_id)
            windows.write(found.where(~closed), batch_id)
            seen.remember(batch, batch_id)
            found.unpersist()
        finally:
            stamped.unpersist()
            records.unpersist()

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def live_arrival_windows(
    messages: DataFrame, out: BatchTable, checkpoint: str, size_ms: int = 5_000, offset_ms: int = 2_000,
    key: str = "product_type_name", interval: str = "1 second",
) -> StreamingQuery:
    """Count a live topic stream's messages per ``key`` in offset windows of the wall clock.

    A message belongs to the window in which its micro-batch is handled; one landed twice counts once.  ``out`` gets
    each window after its end: ``window_start_ms``, ``window_end_ms``, key, ``n`` and ``fired_at``.  A source of beats
    makes a micro-batch of every ``interval``, so windows also close when no more messages come."""
    seen = SeenOffsets(f"{checkpoint}-seen")
    windows = SnapshotTable(f"{checkpoint}-open", f"window_start_ms long, window_end_ms long, `{key}` string, n long")
    beats = messages.sparkSession.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def handle(batch: DataFrame, batch_id: int) -> None:
        now = time.time_ns() // 1_000_000
        start = now - (now - offset_ms) % size_ms
        received = batch.where("beat is null").drop("beat")
        records = topic_records(seen.new_messages(received, batch_id), [key])
        own = records.groupBy(key).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(start).cast("long").alias("window_start_ms"), F.lit(start + size_ms).cast("long").alias("window_end_ms"), key, "n"
        )
        both = windows.before(batch.sparkSession, batch_id).unionByName(own)
        found = both.groupBy("window_start_ms", "window_end_ms", key).agg(F.sum("n").alias("n")).persist()
        try:
            closed = found.where(F.col("window_end_ms") <= now)
            if not closed.isEmpty():
                out.write(closed.withColumn("fired_at", F.timestamp_millis(F.lit(now))), batch_id)
            windows.write(found.where(F.col("window_end_ms") > now), batch_id)
            seen.remember(received, batch_id)
        finally:
            found.unpersist()

    both = messages.unionByName(beats.select(F.lit(True).alias("beat")), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=interval).start()
