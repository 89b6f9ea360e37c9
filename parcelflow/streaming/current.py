"""The current state of every waybill, kept up to date from the archive and the topic.

The table has one row per waybill number: its last image by arrival time, with all 61 fields, and the
number of its images.  Each micro-batch merges its images into the table and writes it anew, so that
superseded images are gone, and a retried batch merges into the same table as before.  An image that comes
late never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelflow.schema import WAYBILL_FIELDS
from parcelflow.sinks.tables import SnapshotTable
from parcelflow.sources.topic import topic_records
from parcelflow.sources.waybills import waybill_records
from parcelflow.streaming.seen import Deliveries

ARCHIVE, TOPIC = "archive", "topic"

_FIELDS = [f.column for f in WAYBILL_FIELDS if f.column != "waybill_no"]
#: Where an image came from. Archive images precede topic messages that arrived at the same time.
_PLACE = {
    "arrived_at": "timestamp", "source": "string", "dt": "date", "hour": "int", "file_name": "string", "row_index": "long",
    "element_index": "int", "partition": "int", "offset": "long",
}
_SCHEMA = ", ".join(
    ["waybill_no string", "n_images long", *[f"`{c}` {t}" for c, t in _PLACE.items()]]
    + [f"{f.column} {f.dtype.simpleString()}" for f in WAYBILL_FIELDS if f.column != "waybill_no"]
)


class CurrentState:
    """The table at ``path``, to be loaded from the archive first and then kept current from the topic."""

    def __init__(self, path: str):
        self.loaded = SnapshotTable(f"{path}/archive", _SCHEMA)
        self.followed = SnapshotTable(f"{path}/topic", _SCHEMA)
        self.deliveries = Deliveries(path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as it is now."""
        followed = self.followed.latest(spark)
        return self.loaded.latest(spark) if followed.isEmpty() else followed

    def load_archive(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Merge the records of an archive stream."""

        def handle(batch: DataFrame, batch_id: int) -> None:
            images = waybill_records(batch, None, keep=["source_time"]).withColumnRenamed("source_time", "arrived_at")
            before = self.loaded.before(batch.sparkSession, batch_id)
            self.loaded.write(merged(before, images.withColumn("source", F.lit(ARCHIVE))), batch_id)

        return _started(stream, handle, checkpoint, trigger)

    def follow_topic(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Merge the messages of a topic stream, except those landed or delivered before."""

        def handle(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            new = self.deliveries.first(batch, batch_id).persist()
            try:
                images = topic_records(new, None).withColumnRenamed("timestamp", "arrived_at").drop("topic")
                before = self.followed.before(spark, batch_id) if batch_id else self.loaded.latest(spark)
                self.followed.write(merged(before, images.withColumn("source", F.lit(TOPIC))), batch_id)
                self.deliveries.remember(batch, new, batch_id)
            finally:
                new.unpersist()

        return _started(messages, handle, checkpoint, trigger)


def _started(stream: DataFrame, handle, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def merged(state: DataFrame, images: DataFrame) -> DataFrame:
    """``state`` with the waybill ``images``.  A waybill that recurs everywhere is merged before the shuffle."""
    own = images.where(F.col("waybill_no").isNotNull()).withColumn("n_images", F.lit(1).cast("long"))
    columns = [*_PLACE, *_FIELDS]
    both = state.unionByName(own, allowMissingColumns=True)
    last = F.max_by(F.struct(*columns), _order()).alias("last")
    return both.groupBy("waybill_no").agg(F.sum("n_images").alias("n_images"), last).select("waybill_no", "n_images", "last.*")


def _order() -> Column:
    """By arrival, then archive before topic, then position."""
    return F.struct(*_PLACE)
