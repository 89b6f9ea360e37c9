"""Per-record running totals and counts in a stream.

Analytic windows are not available on streams, and an update-mode aggregate emits one row per key and
micro-batch, not one per record.  Here every micro-batch is a batch job: its records get their running
values in order (``parcelflow.operators.ordered``), going on from the totals that the batch before it left
in a small table.  A key's records spread over as many tasks as they need, so a key that has most of the
records is no bottleneck.

The totals survive restarts, and a retried batch starts from the same totals and replaces its own output.
Across micro-batches the order is the one in which the source hands out its input (oldest files first;
offsets within a Kafka partition).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelflow.operators.ordered import CHUNKS, COARSE, COUNT, SUM, Running, running_aggregates, with_time_chunks
from parcelflow.schema import ARCHIVE_CHUNK, TOPIC_ORDER
from parcelflow.sinks.tables import BatchTable, SnapshotTable
from parcelflow.sources.waybills import ELEMENT_ORDER


@dataclass(frozen=True)
class Order:
    """Chunks of an order, and the order within them, as ``running_aggregates`` takes them."""

    chunk: Sequence[str]
    order: Sequence[str]
    coarse: Sequence[str]


ARCHIVE_ORDER = Order(ARCHIVE_CHUNK, ELEMENT_ORDER, ["dt", "hour"])
ARRIVAL_ORDER = Order(CHUNKS, TOPIC_ORDER, COARSE)


def totals_table(path: str, key: str) -> SnapshotTable:
    """Where a running job keeps the total and count of each key."""
    return SnapshotTable(path, f"`{key}` string, total decimal(38,6), n long")


def running_values(
    batch: DataFrame, batch_id: int, totals: SnapshotTable, key: str, order: Order, value: str | None = None, name: str = "running"
) -> DataFrame:
    """Add ``name`` to the rows of a micro-batch: the running sum of ``value`` (nulls skipped, null while all are
    null) or, without ``value``, the running count, per ``key`` and on from ``totals``."""
    start = totals.before(batch.sparkSession, batch_id).select(key, F.col("total" if value else "n").alias("total"))
    spec = Running(name, SUM if value else COUNT, value, (key,), start=start)
    return running_aggregates(batch, order.chunk, order.order, [spec], order.coarse)


def carry_totals(batch: DataFrame, batch_id: int, totals: SnapshotTable, key: str, value: str | None = None) -> None:
    """Add a micro-batch to the totals."""
    total = F.sum(value) if value else F.lit(None)
    own = batch.groupBy(key).agg(total.cast("decimal(38,6)").alias("total"), F.count(F.lit(1)).alias("n"))
    both = totals.before(batch.sparkSession, batch_id).unionByName(own)
    totals.write(both.groupBy(key).agg(F.sum("total").cast("decimal(38,6)").alias("total"), F.sum("n").alias("n")), batch_id)


def running_stream(
    stream: DataFrame,
    records: Callable[[DataFrame, int], DataFrame],
    out: str,
    checkpoint: str,
    key: str,
    columns: Sequence[str],
    order: Order,
    value: str | None = None,
    name: str = "running",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write ``columns`` and the running value of every record of ``stream`` to the table ``out``.

    ``records`` decodes a micro-batch, given with its id.  Totals are kept beside the checkpoint."""
    table, totals = BatchTable(out), totals_table(f"{checkpoint}-totals", key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = records(batch, batch_id)
        rows = (with_time_chunks(rows, "timestamp") if order is ARRIVAL_ORDER else rows).persist()
        try:
            found = running_values(rows, batch_id, totals, key, order, value, name)
            table.write(found.select(*columns, name), batch_id)
            carry_totals(rows, batch_id, totals, key, value)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
