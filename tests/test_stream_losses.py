"""Streams keep every message: lagging partitions, rows out of order, and retried batches.

All messages here are made up for the tests."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from parcelflow.functions.codec import decode_record, with_object
from parcelflow.functions.timefmt import format_utc, format_utc_trimmed
from parcelflow.schema import TOPIC_SCHEMA
from parcelflow.sources.topic import topic_quarantine
from parcelflow.sources.waybills import explode_envelope, waybill_records

NINE = dt.datetime(2023, 5, 6, 9, tzinfo=dt.timezone.utc)


def land(spark, folder, rows):
    """Rows (partition, offset, seconds after nine, product)."""
    data = [
        (None, json.dumps({"productTypeName": product}).encode(), "t", p, o, NINE + dt.timedelta(seconds=s), 0, None)
        for p, o, s, product in rows
    ]
    spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                          "timestampType int, headers array<struct<key: string, value: binary>>").select(
        TOPIC_SCHEMA.names).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"totalPiece": null, "total_piece": 3}', None),
        ('{"totalPiece": "x", "total_piece": 3}', None),
        ('{"total_piece": "3"}', 3),
        ('{"totalPiece": true}', None),
        (' {"totalPiece": 4} \n', 4),
    ],
)
def test_members_by_name_and_kind(spark, text, expected):
    row = with_object(spark.createDataFrame([(text,)], "t string"), F.col("t"), "v")
    assert row.select(*decode_record("v", ["total_piece"])).first()[0] == expected


def test_text_after_an_object_is_not_json(spark):
    texts = ['{"data":[]}] x }', '{"data":[]},7] x }', '{"a": 01}', '{"a": 1.}', '{"a": -}', '{"data": []} trailing {', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1', "[1]", '{"a": "}"}']
    rows = topic_quarantine(spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "i int, value binary"))
    assert sorted((r.i, r.reason) for r in rows.collect()) == [(i, "not_json") for i in range(len(texts) - 1)]


def test_numbers_are_kept_as_written(spark):
    body = '{"data": [{"goodsName": 1.50, "productTypeName": 1e3, "calcWeight": 1.5e1, "signType": 2.0, "x": [-0.10, "\\"7, 8"]}]}'
    row = spark.createDataFrame([(body, dt.date(2023, 5, 6), 3, "f", 0)], "message_body string, dt date, hour int, file_name string, row_index long")
    got = waybill_records(row).first()
    assert (got.goods_name, got.product_type_name, got.calc_weight, got.sign_type) == ("1.50", "1e3", 15, 2)
    element = explode_envelope(row).first().element
    assert element.replace(" ", "") == '{"calcWeight":1.5e1,"goodsName":1.50,"productTypeName":1e3,"signType":2.0,"x":[-0.10,"\\"7,8"]}'


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_utc_text_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql("SELECT explode(array(1699162200500000, 1699165800000000, 1678602600000000, -1500000)) AS t")
        ts = F.timestamp_micros("t")
        got = [tuple(r) for r in times.select(format_utc(ts), format_utc_trimmed(ts)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [
        ("2023-11-05 05:30:00", "2023-11-05 05:30:00.5"),
        ("2023-11-05 06:30:00", "2023-11-05 06:30:00"),
        ("2023-03-12 06:30:00", "2023-03-12 06:30:00"),
        ("1969-12-31 23:59:58", "1969-12-31 23:59:58.5"),
    ]
