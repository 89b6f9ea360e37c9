"""Hour-partitioned message archives.

An archive is a Parquet table with one row per archived message and the
partition columns ``dt`` (day) and ``hour`` (0-23, numeric).  Archive order is
``dt``, ``hour``, ``file_name``, ``row_index``; ``(file_name, row_index)``
identifies a row.  Reading goes through ``spark.read.parquet`` so that partition
selection reaches the scan: as partition pruning on a ``dt=/hour=`` directory
layout, or as pushed row-group filters on a flat file.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.functions.timefmt import format_utc_trimmed
from parcelflow.operators.ordered import SUM, exclusive_prefix
from parcelflow.schema import ARCHIVE_CHUNK


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive at ``path``, all partitions."""
    return spark.read.parquet(path)


def partition_filter(partitions: Mapping[str | _dt.date, Iterable[int] | None]) -> Column:
    """Predicate selecting days and, per day, hours (``None`` means the whole day)."""
    cond = None
    for day, hours in partitions.items():
        c = F.col("dt") == F.lit(_dt.date.fromisoformat(day) if isinstance(day, str) else day)
        if hours is not None:
            c = c & F.col("hour").isin([int(h) for h in hours])
        cond = c if cond is None else (cond | c)
    if cond is None:
        raise ValueError("no partitions selected")
    return cond


def partition_glob(partitions: Mapping[str | _dt.date, Iterable[int] | None]) -> str:
    """A path glob matching the ``dt=<day>/hour=<h>`` folders of the chosen
    partitions, for sources that list files (such as file streams)."""
    parts = []
    for day, hours in partitions.items():
        d = day.isoformat() if isinstance(day, _dt.date) else _dt.date.fromisoformat(day).isoformat()
        h = "*" if hours is None else "{" + ",".join(str(int(x)) for x in hours) + "}"
        parts.append(f"dt={d}/hour={h}")
    return parts[0] if len(parts) == 1 else "{" + ",".join(parts) + "}"


def select_partitions(df: DataFrame, partitions: Mapping[str | _dt.date, Iterable[int] | None]) -> DataFrame:
    """Rows of the chosen partitions only."""
    return df.where(partition_filter(partitions))


def message_bodies(df: DataFrame) -> DataFrame:
    """The payload column only."""
    return df.select("message_body")


def with_row_ordinal(df: DataFrame, name: str = "ordinal") -> DataFrame:
    """Add the 1-based rank of each archive row in archive order.

    A row's rank inside its file is ``row_index + 1``, so only the row counts of
    earlier files are needed: one small table per file, prefix-summed over hours
    and files, joined back (broadcast when adaptive execution finds it small).
    The rows themselves are never shuffled or sorted.  A file whose row indexes
    are not exactly ``0 .. n-1`` fails the job, as its ranks would be wrong."""
    files = df.groupBy(*ARCHIVE_CHUNK).agg(
        F.count(F.lit(1)).alias("__tot"), F.max("row_index").alias("__last")
    )
    files = files.withColumn(
        "__ok",
        F.when(
            F.col("__last") + 1 != F.col("__tot"),
            F.raise_error(F.concat(F.lit("row indexes of archive file "), F.col("file_name"),
                                   F.lit(" are not contiguous from 0"))),
        ),
    )
    offsets = exclusive_prefix(files.where(F.col("__ok").isNull()).drop("__ok", "__last"),
                                SUM, [], ARCHIVE_CHUNK, ["dt", "hour"], "__before")
    offsets = offsets.select(*[F.col(c).alias(f"__f_{c}") for c in ARCHIVE_CHUNK], "__before")
    cond = [F.col(c) == F.col(f"__f_{c}") for c in ARCHIVE_CHUNK]
    out = df.join(offsets, cond, "inner")
    ordinal = F.coalesce(F.col("__before"), F.lit(0)) + F.col("row_index") + 1
    return out.withColumn(name, ordinal.cast("long")).drop("__before", *[f"__f_{c}" for c in ARCHIVE_CHUNK])


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text: strings verbatim, integers as digits, dates ``yyyy-MM-dd``,
    timestamps as UTC ``yyyy-MM-dd HH:mm:ss[.fraction]``."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(dtype, T.TimestampNTZType):
            return F.when(c.isNotNull(), F.regexp_replace(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.?0+$", ""))
        return format_utc_trimmed(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    return c.cast("string")


def rows_as_string_map(df: DataFrame, id_columns: Iterable[str] = ("file_name", "row_index")) -> DataFrame:
    """Turn rows of any schema into ``row_map``: column name -> value as text, with
    null values left out.  ``id_columns`` are kept as columns too."""
    pairs = []
    for f in df.schema.fields:
        pairs += [F.lit(f.name), value_text(F.col(f.name), f.dataType)]
    row_map = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    return df.select(*id_columns, row_map.alias("row_map"))


def archive_row_counts(df: DataFrame, day: str | _dt.date) -> DataFrame:
    """Files of one day's partitions with their row counts (null and repeated bodies
    included).  Only ``dt``, ``hour`` and ``file_name`` are read from the files."""
    return (
        select_partitions(df, {day: None})
        .groupBy("dt", "hour", "file_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def archive_day_total(counts: DataFrame) -> DataFrame:
    """The total row count of an ``archive_row_counts`` result, as one row."""
    return counts.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"))
