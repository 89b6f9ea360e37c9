"""Waybill records from the change-envelope archive.

Each usable envelope gives one record per element of its ``data`` array, in
element order.  Records keep the archive position of their message
(``dt``, ``hour``, ``file_name``, ``row_index``) and the 0-based
``element_index``; ``ordinal`` ranks them from 1 in that order.

Unusable envelopes are dropped (``mode="skip"``, the default) or fail the job
(``mode="strict"``, raised inside the JVM on the first bad row); the quarantine
view lists them with a reason.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.codec import data_array, decode_record, envelope_reason, json_text, rows_with, usable_elements, with_object
from parcelflow.operators.ordered import COUNT, Running, running_aggregates
from parcelflow.schema import ARCHIVE_CHUNK, CORE_COLUMNS

POSITION = ["dt", "hour", "file_name", "row_index", "element_index"]
ELEMENT_ORDER = ["row_index", "element_index"]

STRICT = "strict"
SKIP = "skip"


def _guard(parsed: DataFrame, mode: str) -> DataFrame:
    if mode == SKIP:
        return parsed
    if mode != STRICT:
        raise ValueError(f"unknown mode {mode!r}; use 'strict' or 'skip'")
    reason = envelope_reason(F.col("message_body"), F.col("__env"))
    check = F.when(
        reason.isNotNull(),
        F.raise_error(F.concat(F.lit("unusable envelope ("), reason, F.lit(") at "), F.col("file_name"), F.lit(":"),
                               F.col("row_index").cast("string"))),
    )
    return parsed.where(check.isNull())


def envelope_elements(archive: DataFrame, mode: str = SKIP, keep: Sequence[str] = (), marked: bool = False) -> DataFrame:
    """One row per element of each usable envelope: archive position,
    ``element_index`` and the element as VARIANT (``element``), its numbers as in :func:`with_object`."""
    parsed = _guard(with_object(archive, F.col("message_body"), "__env", marked), mode)
    src = parsed.select("dt", "hour", "file_name", "row_index", *keep, data_array(F.col("__env")).alias("__data"))
    return src.select(
        "dt", "hour", "file_name", "row_index", *keep,
        F.posexplode(usable_elements(F.col("__data"))).alias("element_index", "element"),
    ).withColumn("element_index", F.col("element_index").cast("int"))


def waybill_records(
    archive: DataFrame, columns: Iterable[str] | None = CORE_COLUMNS, mode: str = SKIP, keep: Sequence[str] = ()
) -> DataFrame:
    """Typed waybill records (``columns``; ``None`` for all 61) with their position."""
    elements = envelope_elements(archive, mode, keep)
    return elements.select(*POSITION, *keep, *decode_record("element", columns))


#: Rows of an archive file that share a task when records are ranked.
BLOCK_ROWS = 1 << 18


def with_record_ordinal(records: DataFrame, extra: Sequence[Running] = (), name: str = "ordinal") -> DataFrame:
    """Add ``name`` (1-based rank in archive order) and any extra running
    aggregates evaluated in the same order, in one pass over the records.

    Large files are split into blocks of rows, so that none is a single task."""
    blocks = records.withColumn("__block", F.floor(F.col("row_index") / BLOCK_ROWS))
    chunk = [*ARCHIVE_CHUNK, "__block"]
    ranked = running_aggregates(blocks, chunk, ELEMENT_ORDER, [Running(name, COUNT), *extra], coarse=["dt", "hour"])
    return ranked.drop("__block")


def envelope_quarantine(archive: DataFrame) -> DataFrame:
    """Archive rows whose envelope is unusable, with ``reason`` and the body."""
    rows = archive.select("file_name", "row_index", "dt", "hour", "message_body")
    parsed = with_object(rows, F.col("message_body"), "__env")
    judged = parsed.withColumn("__reason", envelope_reason(F.col("message_body"), F.col("__env")))
    return rows_with(judged, F.col("__reason"), "reason").drop("__env", "__reason")


def explode_envelope(archive: DataFrame) -> DataFrame:
    """Elements of each usable envelope's ``data`` array as JSON text, in order."""
    elements = envelope_elements(archive, marked=True)
    return elements.select("file_name", "row_index", "element_index", json_text(F.col("element")).alias("element"))
