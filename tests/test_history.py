"""Versions of waybills against a walk over their images, and ranks within one large file."""

import datetime as dt
from itertools import groupby

from pyspark.sql import functions as F

from parcelflow.plans import archive_jobs
from parcelflow.plans.archive_jobs import VERSION_FIELDS, waybill_change_history
from parcelflow.sources import waybills
from parcelflow.sources.waybills import with_record_ordinal


def test_change_history(spark, tables):
    archive = archive_jobs.decoded(archive_jobs.waybill_archive(spark, tables), keep=["source_time"])
    images = [r for r in with_record_ordinal(archive).collect() if r.waybill_no is not None]
    images.sort(key=lambda r: (r.waybill_no, r.source_time, r.ordinal))
    expected = []
    for number, own in groupby(images, lambda r: r.waybill_no):
        versions = [list(v) for _, v in groupby(own, lambda r: tuple(r[c] for c in VERSION_FIELDS))]
        ends = [v[0].source_time for v in versions[1:]] + [None]
        for i, (v, end) in enumerate(zip(versions, ends, strict=True), 1):
            expected.append((number, i, v[0].source_time, end, len(v), *[v[0][c] for c in VERSION_FIELDS]))
    got = [tuple(r) for r in waybill_change_history(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_one_large_file_spreads_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(waybills, "BLOCK_ROWS", 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(dt.date(2023, 5, 6), 3, "f", i, e) for i in range(2000) for e in range(1 + i % 3)]
    given = spark.createDataFrame(rows, "dt date, hour int, file_name string, row_index long, element_index int")
    got = with_record_ordinal(given).withColumn("task", F.spark_partition_id()).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r.row_index, r.element_index) for r in sorted(got, key=lambda r: r.ordinal)] == [r[3:] for r in rows]
    assert [r.ordinal for r in sorted(got, key=lambda r: r.ordinal)] == list(range(1, len(rows) + 1))
    assert len({r.task for r in got}) > 1
