"""Jobs over the waybill change archive.

Records are the elements of the ``data`` arrays of usable change envelopes,
ranked by ``ordinal`` in archive order (day, numeric hour, file, row, element).
Change images are never deduplicated: a waybill that changes three times counts
three times, and a message archived twice counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.codec import encode_record
from parcelflow.functions.timefmt import event_time, utc_day, utc_hour
from parcelflow.operators.ordered import (
    CHUNKS,
    COARSE,
    COUNT,
    MAX_BEFORE,
    SUM,
    Running,
    running_aggregates,
    with_time_chunks,
)
from parcelflow.operators.windows import is_late, window_counts, with_window
from parcelflow.schema import CORE_COLUMNS, WAYBILL_FIELDS
from parcelflow.sinks.console import pair_line
from parcelflow.sources.archive import read_archive, select_partitions
from parcelflow.sources.waybills import (
    POSITION,
    SKIP,
    envelope_quarantine as _envelope_quarantine,
    explode_envelope as _explode_envelope,
    waybill_records,
    with_record_ordinal,
)
from parcelflow.workspace import materialize

WAYBILL_ARCHIVE = "waybill_archive"
WAYBILL_COLUMNS = [f.column for f in WAYBILL_FIELDS]

# The partitions the archive jobs read: one day, five hours.
CHOSEN_HOURS = {"2023-05-06": [3, 6, 8, 18, 20]}

EVENT_WINDOW_MS = 30_000
EVENT_WINDOW_OFFSET_MS = 5_000
ARRIVAL_WINDOW_MS = 5_000
ARRIVAL_WINDOW_OFFSET_MS = 2_000


def waybill_archive(spark: SparkSession, tables: str) -> DataFrame:
    return read_archive(spark, f"{tables}/{WAYBILL_ARCHIVE}.parquet")


def decoded(archive: DataFrame, columns=CORE_COLUMNS, keep=(), mode: str = SKIP) -> DataFrame:
    """Records of ``archive`` decoded once and written to the scratch folder."""
    return materialize(waybill_records(archive, columns, mode, keep), "waybills")


# -- records ------------------------------------------------------------------------------


def waybill_source(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of the archive with its position and ordinal."""
    recs = with_record_ordinal(decoded(waybill_archive(spark, tables)))
    return recs.select(
        "ordinal", "dt", "hour", "file_name", "row_index", "element_index", *CORE_COLUMNS
    )


def waybill_records_all_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of the archive decoded into all 61 waybill fields, with its
    position and ordinal."""
    recs = with_record_ordinal(decoded(waybill_archive(spark, tables), None))
    return recs.select("ordinal", "dt", "hour", "file_name", "row_index", "element_index", *WAYBILL_COLUMNS)


def explode_envelope(spark: SparkSession, tables: str) -> DataFrame:
    """Elements of each usable envelope as JSON text, with their position."""
    return _explode_envelope(waybill_archive(spark, tables))


def envelope_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Unusable archive rows with the reason (the body is kept for the quarantine table)."""
    return _envelope_quarantine(waybill_archive(spark, tables)).select(
        "file_name", "row_index", "dt", "hour", "reason"
    )


# -- running totals ----------------------------------------------------------------------


def _goods_running(records: DataFrame) -> DataFrame:
    spec = Running("running_weight", SUM, "calc_weight", ("goods_name",))
    return with_record_ordinal(records, [spec]).select("ordinal", "goods_name", "running_weight")


def _signed(records: DataFrame):
    return F.col("sign_type").isNotNull() & (F.col("sign_type") != 10)


def _signed_product_running(records: DataFrame) -> DataFrame:
    keep = _signed(records)
    spec = Running("running_weight", SUM, "calc_weight", ("product_type_name",), where=keep)
    out = with_record_ordinal(records.withColumn("__keep", keep), [spec])
    return out.where("__keep").select("ordinal", "product_type_name", "running_weight")


def goods_weight_running_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Five chosen hours: per record, the running weight total of its goods name."""
    archive = select_partitions(waybill_archive(spark, tables), CHOSEN_HOURS)
    return _goods_running(decoded(archive, ["goods_name", "calc_weight"]))


def goods_weight_running_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The goods job's printed results: ``(goods_name,running_weight)`` per record."""
    totals = goods_weight_running_totals(spark, tables)
    return totals.select("ordinal", pair_line(F.col("goods_name"), F.col("running_weight")).alias("line"))


def signed_product_weight_running_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Five chosen hours: per signed-for record (sign type not null, not 10), the
    running weight total of its product type."""
    archive = select_partitions(waybill_archive(spark, tables), CHOSEN_HOURS)
    return _signed_product_running(decoded(archive, ["product_type_name", "calc_weight", "sign_type"]))


def running_weight_by_goods(spark: SparkSession, tables: str) -> DataFrame:
    """Whole archive: per record, the running weight total of its goods name."""
    return _goods_running(decoded(waybill_archive(spark, tables), ["goods_name", "calc_weight"]))


def running_weight_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Whole archive: per signed-for record, the running weight total of its product type."""
    return _signed_product_running(
        decoded(waybill_archive(spark, tables), ["product_type_name", "calc_weight", "sign_type"])
    )


def running_count_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Whole archive: per record, the running count of records of its product type."""
    recs = decoded(waybill_archive(spark, tables), ["product_type_name"])
    spec = Running("running_count", COUNT, key=("product_type_name",))
    return with_record_ordinal(recs, [spec]).select("ordinal", "product_type_name", "running_count")


def goods_weight_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Whole archive: total weight and record count per goods name."""
    recs = waybill_records(waybill_archive(spark, tables), ["goods_name", "calc_weight"])
    return recs.groupBy("goods_name").agg(
        F.sum("calc_weight").cast("decimal(38,6)").alias("total_weight"), F.count(F.lit(1)).alias("n_records")
    )


# -- publishing ----------------------------------------------------------------------------


def waybill_archive_to_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Five chosen hours: one flat JSON message per record, in ordinal order."""
    archive = select_partitions(waybill_archive(spark, tables), CHOSEN_HOURS)
    recs = with_record_ordinal(decoded(archive, None))
    return recs.select("ordinal", encode_record().alias("value"))


# -- windows -----------------------------------------------------------------------------


def arrival_window_count(spark: SparkSession, tables: str) -> DataFrame:
    """Whole archive: records per product type in 5 s windows offset 2 s, on the
    archive row's ``source_time`` (arrival)."""
    recs = waybill_records(waybill_archive(spark, tables), ["product_type_name"], keep=["source_time"])
    return window_counts(recs, "source_time", ARRIVAL_WINDOW_MS, ARRIVAL_WINDOW_OFFSET_MS, ["product_type_name"])


def kept_and_late(spark: SparkSession, tables: str) -> DataFrame:
    """Every archive record replayed by arrival (``source_time``, then ordinal), with
    its event time, its 30 s window (offset 5 s), the watermark in force (largest
    earlier event time) and whether it is late."""
    recs = decoded(waybill_archive(spark, tables), ["send_time", "product_type_name"], keep=["source_time"])
    recs = with_record_ordinal(recs).select(
        "ordinal", "source_time", "product_type_name",
        event_time(F.col("send_time"), F.col("source_time")).alias("event_time"),
    )
    recs = materialize(with_time_chunks(recs, "source_time"), "replay-order")
    spec = Running("watermark", MAX_BEFORE, "event_time")
    out = running_aggregates(recs, CHUNKS, ["source_time", "ordinal"], [spec], coarse=COARSE)
    out = with_window(out, "event_time", EVENT_WINDOW_MS, EVENT_WINDOW_OFFSET_MS)
    return out.withColumn("late", is_late(F.col("window_end"), F.col("watermark")))


def drop_late_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Records kept by the 30 s event-time windows, with the window each falls into."""
    return kept_and_late(spark, tables).where(~F.col("late")).select("ordinal", "product_type_name", "window_start")


def event_window_count(spark: SparkSession, tables: str) -> DataFrame:
    """Kept records per product type in 30 s event-time windows offset 5 s."""
    kept = kept_and_late(spark, tables).where(~F.col("late"))
    return kept.groupBy("window_start", "window_end", "product_type_name").agg(F.count(F.lit(1)).alias("n"))


# -- state ---------------------------------------------------------------------------------


def waybill_latest_image(spark: SparkSession, tables: str) -> DataFrame:
    """Current state per waybill number: its latest image in archive order and the
    number of images.  Max-by runs as a partial aggregate, so a waybill that
    recurs everywhere is merged map-side first."""
    recs = with_record_ordinal(decoded(waybill_archive(spark, tables)))
    recs = recs.where(F.col("waybill_no").isNotNull())
    rest = [c for c in CORE_COLUMNS if c != "waybill_no"]
    latest = F.max_by(F.struct(*rest), F.col("ordinal"))
    out = recs.groupBy("waybill_no").agg(
        F.max("ordinal").alias("last_ordinal"), F.count(F.lit(1)).alias("n_images"), latest.alias("__img")
    )
    return out.select("last_ordinal", "n_images", "waybill_no", *[F.col(f"__img.{c}").alias(c) for c in rest])


# What makes a new version of a waybill when it changes.
VERSION_FIELDS = [c for c in CORE_COLUMNS if c != "waybill_no"]


def waybill_change_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each waybill, with the time it was valid and its number of images.

    Images are taken as they arrived (``source_time``, then ordinal).  One that equals the image before it in
    ``VERSION_FIELDS`` belongs to the same version.  A waybill that recurs everywhere spreads over tasks, by time."""
    recs = with_record_ordinal(decoded(waybill_archive(spark, tables), keep=["source_time"]))
    recs = recs.where(F.col("waybill_no").isNotNull()).select("ordinal", "source_time", *CORE_COLUMNS)
    # The largest earlier image is the last one, as images begin with their place.
    image = F.struct("source_time", "ordinal", *VERSION_FIELDS)
    staged = materialize(with_time_chunks(recs, "source_time").withColumn("image", image), "images")
    order, key = ["source_time", "ordinal"], ("waybill_no",)
    found = running_aggregates(staged, CHUNKS, order, [Running("before", MAX_BEFORE, "image", key)], coarse=COARSE)
    same = F.lit(True)
    for c in VERSION_FIELDS:
        same &= F.col(c).eqNullSafe(F.col(f"before.{c}"))
    changed = F.when(F.col("before").isNotNull() & same, 0).otherwise(1)
    flagged = materialize(found.withColumn("changed", changed).drop("before", "image"), "changes")
    numbered = running_aggregates(flagged, CHUNKS, order, [Running("version", SUM, "changed", key)], coarse=COARSE)
    versions = numbered.groupBy("waybill_no", "version").agg(
        F.min("source_time").alias("valid_from"), F.count(F.lit(1)).alias("n_images"), *[F.any_value(c).alias(c) for c in VERSION_FIELDS]
    )
    versions = materialize(versions, "versions")
    following = versions.select("waybill_no", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    history = versions.join(following, ["waybill_no", "version"], "left")
    return history.select("waybill_no", "version", "valid_from", "valid_to", "n_images", *VERSION_FIELDS)


def site_sign_deadline_report(spark: SparkSession, tables: str) -> DataFrame:
    """Waybills per UTC day of their signing deadline and signing site, by how they
    kept it: signed ``on_time``, signed ``late``, signed without a time
    (``undated``) or ``unsigned``; ``due`` is their sum.

    Each waybill counts once, as its latest image has it, and not at all when that
    image has no deadline.  Null and empty site codes are one group, shown as null."""
    fields = ["sign_type", "sign_time", "last_sign_time", "sign_site_code"]
    recs = waybill_records(waybill_archive(spark, tables), ["waybill_no", *fields])
    latest = F.max_by(F.struct(*fields), F.struct(*POSITION))
    images = recs.where(F.col("waybill_no").isNotNull()).groupBy("waybill_no").agg(latest.alias("image"))
    due = images.select("image.*").where(F.col("last_sign_time").isNotNull())
    signed, in_time = _signed(due), F.col("sign_time") <= F.col("last_sign_time")
    return due.groupBy(
        utc_day(F.col("last_sign_time")).alias("due_day"),
        F.nullif(F.col("sign_site_code"), F.lit("")).alias("sign_site_code"),
    ).agg(
        F.count(F.lit(1)).alias("due"),
        F.count_if(signed & in_time).alias("on_time"),
        F.count_if(signed & ~in_time).alias("late"),
        F.count_if(signed & F.col("sign_time").isNull()).alias("undated"),
        F.count_if(~signed).alias("unsigned"),
    )


def approx_distinct_waybills(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct waybill numbers per product type and event hour (event
    time = send time, else the archive row's source time), with HyperLogLog++."""
    recs = waybill_records(
        waybill_archive(spark, tables), ["waybill_no", "send_time", "product_type_name"], keep=["source_time"]
    ).where(F.col("waybill_no").isNotNull())
    hour = utc_hour(event_time(F.col("send_time"), F.col("source_time")))
    return recs.groupBy(hour.alias("event_hour"), "product_type_name").agg(
        F.approx_count_distinct("waybill_no", rsd).cast("long").alias("approx_waybills")
    )
